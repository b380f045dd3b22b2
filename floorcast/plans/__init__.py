"""Jobs that read and write the warehouse. Each job step runs in a single transaction."""
