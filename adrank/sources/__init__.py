"""Readers and writers of the engine's tables: snapshots, tasks, labels, skips and pages."""
