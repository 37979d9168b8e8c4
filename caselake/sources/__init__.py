"""Readers and writers for table directories, published versions, CSV, JSON, JDBC and the catalog."""
