"""Complete jobs, one function per job, each taking (spark, tables_dir)."""
