"""Readers and writers for tables, CSV files, workbooks, line-delimited text files and model directories."""
