"""Writers for GeoParquet, JSON lookups and tile archives, and their versioned output folders."""
