"""Data-parallel classifiers and their validation."""
