"""I/O for source files, input tables, the warehouse and scratch storage."""
