"""Whole jobs over a folder of input tables. Each job takes ``(spark, source_dir)``."""
