"""End-to-end jobs.  Each public ``name(spark, root)`` reads the raw tables in
folder ``root`` and returns the job's result as a lazy DataFrame."""
