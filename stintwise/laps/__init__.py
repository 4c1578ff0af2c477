"""Lap-level transformations: timing feed to raw exports, and raw exports to lap facts."""
