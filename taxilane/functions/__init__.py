"""Column-level functions: strict text parsing, ride features, planar geometry."""
