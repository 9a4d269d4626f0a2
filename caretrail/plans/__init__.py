"""Jobs: each query as a function of (spark, data_dir), and the multi-step loads."""
