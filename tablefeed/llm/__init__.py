"""Training-data operators: sharding, packing, quality, search, deduplication, token counts."""
