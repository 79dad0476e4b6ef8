"""Data quality: gates that reject invalid loads, declarative table tests, and checks that return violations."""
