"""Table I/O and scratch storage on any Spark-supported file system."""
