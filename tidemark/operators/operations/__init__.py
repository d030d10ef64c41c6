"""Operators for monitoring services, batch jobs, hosts, third-party providers and spend."""
