"""Structured Streaming twins of the batch jobs, restartable from a checkpoint."""
