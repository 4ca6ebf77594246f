"""Sources: message topics (Kafka or Parquet dumps), Parquet tables and CSV files."""
