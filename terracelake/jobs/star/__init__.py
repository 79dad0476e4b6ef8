"""Star schema reports that join fact tables through their dimensions."""
