"""Jobs of the posting flow over a folder of exported topic logs, each a function of (spark, tables_dir)."""
