"""Jobs for movie ratings data."""
