"""Batch jobs that compose operators and persist their outputs and state."""
