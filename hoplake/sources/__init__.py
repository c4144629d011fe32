"""I/O for the paginated API, the input tables and the lake tables."""
