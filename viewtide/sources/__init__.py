"""I/O for input tables, the landing directory, the warehouse and scratch space."""
