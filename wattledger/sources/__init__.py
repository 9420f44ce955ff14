"""Input readers and output writers for any Spark-supported file system."""
