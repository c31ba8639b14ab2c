"""Queries over a folder of tables: each function takes (spark, tables_dir) and returns a DataFrame."""
