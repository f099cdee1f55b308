"""Readers for landing tables and rule sets, and writers for tables, text files and workbooks."""
