"""DataFrame transformations for points, trips, zones and roads."""
