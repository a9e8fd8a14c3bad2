"""I/O for declared tables, atomic commits, scratch storage and landing CSV files."""
