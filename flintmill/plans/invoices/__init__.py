"""Jobs for online retail invoice data."""
