"""Reading and writing tables and landed CSV files."""
