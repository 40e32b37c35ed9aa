"""Column expressions for text, paths, hashes, timestamps and file formats."""
