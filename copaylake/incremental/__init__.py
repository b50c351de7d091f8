"""Tables maintained incrementally by merging one batch at a time."""
