"""Report jobs. Each takes a SparkSession and a source location and returns a report DataFrame."""
