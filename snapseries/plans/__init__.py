"""End-to-end jobs.  Each takes ``(spark, root)`` and returns one DataFrame."""
