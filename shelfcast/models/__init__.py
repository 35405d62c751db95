"""Trainable models: boosted trees, per-series smoothing and smaller explanatory models."""
