"""Fold preparation, training, scoring and export jobs that take a dataset and an output path."""
