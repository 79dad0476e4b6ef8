"""Spatial joins and measurements, implemented as equi-joins on grid cells."""
