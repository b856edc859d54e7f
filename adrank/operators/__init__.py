"""Relational operators of the engine: ranks, keep-last, near-duplicate join, graphs, metrics, models."""
