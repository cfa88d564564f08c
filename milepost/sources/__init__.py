"""Data sources and sinks: Parquet tables, CSV drops, SQL databases and the workspace."""
