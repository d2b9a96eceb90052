"""Storage layer: scratch space and Parquet outputs with atomic commits."""
