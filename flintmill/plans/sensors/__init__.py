"""Streaming and machine learning jobs for motion sensor readings."""
