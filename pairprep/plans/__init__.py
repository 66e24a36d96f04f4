"""Batch jobs: each reads input paths, composes operators and writes an output path."""
