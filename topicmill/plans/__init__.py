"""Batch jobs that chain the operators and write their results to output directories.

Each job writes only to its own subdirectories of the given directory, and a rerun overwrites only those.
"""
