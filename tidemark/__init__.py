"""Tidemark: Spark jobs for monitoring warehouse tables, services, batch jobs and cloud spend."""

__version__ = "0.1.0"
