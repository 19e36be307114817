"""Reading and writing tables, landing CSV files and relational databases."""
