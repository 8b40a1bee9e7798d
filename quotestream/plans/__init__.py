"""End-to-end jobs.  Each takes ``(spark, data_dir)``, reads the stored tables of a
warehouse folder and returns its result as a DataFrame."""
