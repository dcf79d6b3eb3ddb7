"""NumPy helpers for processing geometries, geometry pairs and tiles inside Spark tasks."""
