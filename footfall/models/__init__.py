"""Recommenders and embedding models, fitted and applied as Spark jobs."""
