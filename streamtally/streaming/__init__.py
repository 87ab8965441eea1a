"""Structured Streaming jobs: sources replayed as streams, foreachBatch sinks and checkpoints."""
