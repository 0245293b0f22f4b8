"""Business jobs, one module per domain. Each public job takes ``(spark, data_dir)``."""
