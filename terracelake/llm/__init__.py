"""Operators that turn crawled pages and documents into training data for language models.

Each operator is a DataFrame transformation in its own module. ``jobs`` applies them to the corpus tables with
production settings, and ``python -m terracelake.llm`` runs those jobs. The warehouse never imports this package.
"""
