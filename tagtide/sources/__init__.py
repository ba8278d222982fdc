"""Sources and sinks: input tables, the raw feed, topics and commit-based Parquet tables."""
