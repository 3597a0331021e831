"""Streaming jobs that process reviews incrementally and resume after a restart."""
