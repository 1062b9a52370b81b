"""Input readers and output writers: Parquet tables, CSV files and raw deliveries."""
