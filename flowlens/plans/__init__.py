"""Composite jobs: quality, profiling, training, reporting and scoring."""
