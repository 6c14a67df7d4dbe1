"""Spark helpers shared by the corpus operators."""
