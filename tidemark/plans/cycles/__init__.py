"""End-to-end monitoring cycles, each run as a single restartable job."""
