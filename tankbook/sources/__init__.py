"""Storage I/O for source tables, invoice files, the warehouse and databases."""
