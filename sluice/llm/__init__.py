"""Training-data operators: cleaning, de-duplication, privacy, tokenising, packing and sharding."""
