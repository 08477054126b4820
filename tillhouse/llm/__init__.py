"""Text and embedding preprocessing for LLM training: filtering, deduplication, mixing, encoding and sharding."""
