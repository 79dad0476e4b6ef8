"""Zonal statistics per ward from satellite rasters: vegetation index (NDVI) and land cover."""
