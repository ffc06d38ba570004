"""Column expressions and small-matrix linear algebra for fitting models from aggregates."""
