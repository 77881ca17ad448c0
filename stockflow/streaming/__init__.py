"""Structured Streaming variants of the loads and folds, with per-batch outputs and table snapshots."""
