"""Storage utilities for checkpoints, small metadata files and versioned outputs."""
