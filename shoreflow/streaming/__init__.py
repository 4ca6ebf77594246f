"""Structured Streaming jobs: topic in, table or topic out, resumable from a checkpoint."""
