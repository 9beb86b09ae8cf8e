"""Structured Streaming jobs, each of which can be stopped and resumed from its output folder."""
