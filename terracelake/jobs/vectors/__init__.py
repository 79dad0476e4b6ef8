"""Similarity search over the stored vectors."""
