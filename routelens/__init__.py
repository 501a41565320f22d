"""Measure how token swaps are routed over exchanges ("venues"), on Apache Spark."""

__version__ = "0.1.0"
