"""Operators that turn a raw text corpus into training data for language models.

Each top-level module implements one operator. ``kernels`` contains their executor-side array code,
and ``support`` contains shared Spark helpers. The rest of the library does not depend on this
package.
"""
