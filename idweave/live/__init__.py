"""Published tables updated incrementally, at a cost that scales with the delivered data."""
