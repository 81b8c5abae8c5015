"""Jobs for precomputed embedding vectors."""
