"""Named queries: each takes ``(spark, base_dir)`` and returns a DataFrame over that folder's tables."""
