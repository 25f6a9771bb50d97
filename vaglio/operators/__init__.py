"""Table-agnostic DataFrame operators built from Spark expressions."""
