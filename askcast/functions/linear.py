"""Arithmetic on sparse term vectors, evaluated in the JVM."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, exp, from_json, lit, unwrap_udt, zip_with

from askcast.functions.binding import bind


def constant_array(values: Sequence[float]) -> Column:
    """An ``array<double>`` literal, sent to the JVM in one call instead of one per element."""
    return from_json(lit(json.dumps(list(values))), "array<double>")


def term_buckets(term_vector: Column | str) -> Column:
    """Return the active bucket indices of a sparse term vector, in ascending order."""
    return unwrap_udt(term_vector)["indices"]


def term_counts(term_vector: Column | str) -> Column:
    """Return the counts of a sparse term vector, aligned with ``term_buckets``."""
    return unwrap_udt(term_vector)["values"]


def dot(term_vector: Column | str, weights: Column) -> Column:
    """Compute the dot product of a sparse term vector and an array of weights.

    Products are summed in bucket order, so texts with the same terms get identical results.
    """

    def sum_products(vector: Column) -> Column:
        products = zip_with(
            vector["indices"],
            vector["values"],
            lambda bucket, count: count * weights[bucket],
        )
        return aggregate(products, lit(0.0), lambda acc, product: acc + product)

    return bind(unwrap_udt(term_vector), sum_products)


def sigmoid(margin: Column) -> Column:
    """Convert a log-odds margin to a probability."""
    return 1 / (1 + exp(-margin))
