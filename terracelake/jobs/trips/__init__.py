"""Taxi trip pipeline, from monthly source files to gold summaries."""
