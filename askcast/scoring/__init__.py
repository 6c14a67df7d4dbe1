"""Scoring and evaluation of fitted classifiers on requests, texts and examples."""
