"""Jobs for the document corpus."""
