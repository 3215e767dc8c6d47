"""Batch jobs that update the warehouse. Each is safe to rerun after an interruption."""
