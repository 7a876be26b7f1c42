"""Data sources and sinks: table schemas, folders, CSV files and incrementally updated tables."""
