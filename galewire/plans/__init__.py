"""Jobs and reports. Those that take ``(spark, data_dir)`` run on a folder of source tables."""
