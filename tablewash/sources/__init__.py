"""I/O for input tables, job outputs, stored tables and scratch space."""
