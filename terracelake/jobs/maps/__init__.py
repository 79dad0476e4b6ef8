"""Open map layers: administrative divisions, places and land features."""
