"""Readers and writers for monthly files, stored tables, CSV and SQL databases."""
