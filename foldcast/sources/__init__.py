"""Readers and writers for datasets, fold directories, prediction files, logs and stored results."""
