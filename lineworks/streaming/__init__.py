"""Structured Streaming jobs whose results survive restarts without double counting."""
