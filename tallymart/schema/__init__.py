"""Schema definitions for the source extracts and warehouse tables. Schemas are never inferred."""
