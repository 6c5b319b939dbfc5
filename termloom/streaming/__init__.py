"""Streaming jobs that process incoming queries, documents and changes, and resume from checkpoints."""
