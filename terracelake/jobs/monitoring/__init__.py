"""Load monitoring across all input tables."""
