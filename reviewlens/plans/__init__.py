"""Jobs over a folder of named tables: each takes (spark, folder), returns a DataFrame."""
