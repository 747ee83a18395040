"""Test data, single-machine reference implementations and comparison helpers."""
