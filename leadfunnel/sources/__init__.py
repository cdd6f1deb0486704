"""I/O for Parquet tables, CSV deliveries, output folders and the catalog."""
