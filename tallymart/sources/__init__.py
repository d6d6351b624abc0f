"""Data sources and sinks: extract folders, warehouse storage and databases."""
