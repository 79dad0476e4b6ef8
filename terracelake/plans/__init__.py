"""Build plan for the whole warehouse: tables, their dependencies and their tests."""
