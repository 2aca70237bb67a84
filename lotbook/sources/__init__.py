"""I/O for input tables, CSV exports, data layers, stored tables and the catalog."""
