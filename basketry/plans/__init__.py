"""Jobs: one function per named query taking ``(spark, source_dir)``, and the layer jobs."""
