"""Readers and writers for input tables, workbooks, CSV files and tables maintained by jobs."""
