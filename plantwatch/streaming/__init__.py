"""Structured Streaming jobs. Each stores its checkpoints, state and results in a warehouse."""
