"""End-to-end pipelines across all layers, as a full refresh or an incremental load."""
