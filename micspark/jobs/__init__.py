"""Batch jobs that write to a store or an output folder. Each is safe to rerun, even after an interruption."""
