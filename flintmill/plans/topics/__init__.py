"""Batch and streaming jobs over raw text lines from message broker topics."""
