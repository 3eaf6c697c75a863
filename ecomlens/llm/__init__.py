"""Training-data operators: filtering, deduplication, formatting and packing of text corpora."""
