"""Data sources: the input tables and the two text file formats read from landing folders."""
