"""Jobs over a folder of tables; each returns a DataFrame."""
