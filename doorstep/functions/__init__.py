"""Column expressions for text, coordinates, projections, space-filling curves, tiles and shapes."""
