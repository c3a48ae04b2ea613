"""Read raw exports and write tables to files and databases."""
