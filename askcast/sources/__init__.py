"""Readers and writers for tables, splits, metrics and staging folders."""
