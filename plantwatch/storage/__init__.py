"""Storage layer: Parquet tables with idempotent upserts, and shared scratch space."""
