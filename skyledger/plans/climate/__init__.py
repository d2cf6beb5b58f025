"""Climate patterns across years and locations."""
