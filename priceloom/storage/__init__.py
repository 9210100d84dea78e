"""Storage for results and intermediate data, as Parquet directories on any Hadoop-compatible file system."""
