"""Batch jobs that write to a ``Warehouse``: layer builds, incremental merges and workbook cleaning."""
