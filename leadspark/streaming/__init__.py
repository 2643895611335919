"""Structured Streaming forms of scoring, archiving and windowed alerts."""
