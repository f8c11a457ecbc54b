"""Table readers, declared schemas and the schema check."""
