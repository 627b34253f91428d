"""K-Means, Ward and DBSCAN as Spark jobs, plus metrics for comparing their results.

Spark partitions, shuffles and aggregates the points; NumPy only does the arithmetic on the bounded
block of rows within each task. Point pairs are never materialized.
"""
