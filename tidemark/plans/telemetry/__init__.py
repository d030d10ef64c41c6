"""Telemetry collectors and the dashboards built on their snapshots."""
