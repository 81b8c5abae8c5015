"""Graph algorithms implemented with DataFrame joins.

A graph is a DataFrame of directed edges with non-null `src` and `dst` columns and optional
attribute columns. Per-vertex results identify each vertex in an `id` column.
"""
