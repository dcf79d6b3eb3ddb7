"""Distance units and tolerances used throughout the library."""

# Planar approximation: the same degrees-to-metres factor applies to both axes.
METRES_PER_DEGREE = 111_000.0

# Distances that differ by less than this are treated as equal, so a point this close to an edge is on it.
EPSILON_M = 1e-6
EPSILON_DEG = EPSILON_M / METRES_PER_DEGREE

# Maximum distance an address may lie outside its municipality without being flagged.
TOLERANCE_M = 110.0
