"""DataFrame transformations for readings, segments, cycles and events."""
