"""Storage layer: scratch tables, published versions and upsert tables."""
