"""Data sources and sinks: landed CSV files, persisted tables and the shared scratch directory."""
