"""Input and output: Parquet tables, message topics, capture exports and relational databases."""
