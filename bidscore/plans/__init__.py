"""Jobs over a folder of request tables: each takes (spark, tables_dir)."""
