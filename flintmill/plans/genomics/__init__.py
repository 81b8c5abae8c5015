"""Jobs for DNA sequence files and gene expression data."""
