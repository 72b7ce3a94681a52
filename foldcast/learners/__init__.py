"""Regressors for the three model families, plus ensembling and model persistence."""
