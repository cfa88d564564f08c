"""Bronze layer: all delivered reports as raw strings, stored as Parquet partitioned by delivery day."""
