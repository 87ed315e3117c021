"""Column-level helpers: parsing dirty text, window bounds and alert text."""
