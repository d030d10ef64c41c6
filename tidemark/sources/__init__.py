"""Readers for input exports and storage for output tables."""
