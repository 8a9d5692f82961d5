"""Readers and writers for input tables, delivered files, workbooks and the warehouse."""
