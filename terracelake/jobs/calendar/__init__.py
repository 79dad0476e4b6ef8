"""The calendar dimension: years, months and days."""
