"""Training, persistence, scoring and evaluation of the boosted-tree fraud model."""
