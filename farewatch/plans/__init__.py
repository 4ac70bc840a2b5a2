"""Ready-made jobs.  Each takes a Spark session and the folder holding the
tables (``<folder>/<name>.parquet``) and returns a DataFrame; jobs that must
write (tables, messages, documents, checkpoints) write under the session's
``spark.checkpoint.dir`` and return what they wrote, read back."""
