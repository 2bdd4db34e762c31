"""Structured Streaming jobs: continuous versions of the batch jobs, restartable from a checkpoint."""
