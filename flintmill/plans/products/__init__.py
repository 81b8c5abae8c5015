"""Jobs for the product catalog and its change feed."""
