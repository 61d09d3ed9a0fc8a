"""Batch jobs and reports. Those that take ``(spark, data_dir)`` run on a folder of input tables."""
