"""Structured Streaming: sources, restartable runs, idempotent sinks and stateful operators."""
