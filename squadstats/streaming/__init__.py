"""Structured Streaming speed layer and the new-player topic."""
