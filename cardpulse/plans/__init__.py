"""Ready-made jobs over a folder of tables, each returning a DataFrame, with reference SQL."""
