"""The churn preset and the jobs built on it. Every job takes (spark, data_dir) with
its input tables stored as <data_dir>/<name>.parquet."""
