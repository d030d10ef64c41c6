"""Jobs that ingest and analyze the log export."""
