"""Data I/O for source folders, published tables and scratch storage."""
