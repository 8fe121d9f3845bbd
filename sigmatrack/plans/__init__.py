"""Ready-made jobs over a folder of tables: each returns the DataFrame of one result."""
