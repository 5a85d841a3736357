"""I/O for input tables, versioned output tables, named files and scratch tables."""
