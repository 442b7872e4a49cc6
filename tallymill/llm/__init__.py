"""Text corpus preprocessing for language model training: filtering, deduplication, scanning and packing."""
