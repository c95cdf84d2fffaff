"""Structured Streaming jobs that incrementally update corpora, counts, scores and models."""
