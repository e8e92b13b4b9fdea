"""Geospatial analysis of listings."""
