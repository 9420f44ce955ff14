"""Batch jobs. Each reads from input paths, writes under an output directory, and is safe to rerun."""
