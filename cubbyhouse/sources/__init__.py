"""I/O for source feeds, the source database, stored tables and scratch storage."""
