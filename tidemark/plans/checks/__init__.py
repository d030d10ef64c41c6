"""Data quality checks, the job that runs them, and their dashboards."""
