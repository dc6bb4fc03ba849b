"""Whole reports and the runnable ``(spark, source_dir)`` jobs."""
