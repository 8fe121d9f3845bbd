"""Sources and sinks: Kafka topics, recorded log files, Parquet tables, CSV reports."""
