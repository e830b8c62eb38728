"""Column expressions for timestamps, distances, grids and planar geometry."""
