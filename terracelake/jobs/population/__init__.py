"""Gridded population jobs."""
