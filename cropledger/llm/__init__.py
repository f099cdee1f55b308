"""Text corpus preparation for language-model training: filtering, deduplication, mixing and output."""
