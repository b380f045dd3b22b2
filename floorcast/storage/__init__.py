"""Table definitions and the storage layer."""
