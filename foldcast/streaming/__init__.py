"""Structured Streaming jobs that incrementally update joined rows, predictions and reports."""
