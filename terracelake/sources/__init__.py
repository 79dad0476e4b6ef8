"""Readers and writers for raw inputs, the landing zone, text formats and warehouse tables."""
