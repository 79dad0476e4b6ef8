"""Daily weather: archive responses per ward, and gridded reanalysis per locality."""
