"""I/O for CSV feeds, directories and stored tables."""
