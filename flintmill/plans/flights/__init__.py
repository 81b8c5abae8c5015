"""Jobs for scheduled flight and airport data."""
