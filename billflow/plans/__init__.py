"""Jobs: operators composed over a folder of raw tables, returning DataFrames."""
