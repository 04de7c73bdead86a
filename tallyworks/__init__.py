"""Spark jobs for retail, ratings, graph, log and event analytics."""

__version__ = "0.2.0"
