"""Training-data operators: language, quality, duplicates, extraction, tokenization and packing."""
