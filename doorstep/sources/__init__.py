"""Readers for landing tables, zipped CSV, shapefiles, JSON lookups and GeoParquet."""
