"""Operators that catalog, profile, check and reconcile warehouse tables."""
