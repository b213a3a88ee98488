"""Vector arithmetic on ``array`` and ML vector columns, evaluated entirely in the JVM."""

import json
import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_size,
    coalesce,
    col,
    exp,
    expr,
    from_json,
    get,
    greatest,
    lit,
    log1p,
    rint,
    transform,
    unwrap_udt,
    when,
)
from pyspark.sql.types import ArrayType, NumericType

from tallyfit.functions.sql_text import double, quoted, dot_product_sql

# Dot products up to this width are unrolled so that Spark can use code generation.
MAX_UNROLLED_WIDTH = 64


def array_literal(values: Iterable[float], element_type: str = "double") -> Column:
    """Build an array literal using one plan node and one JVM call, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def all_finite(values: Column) -> Column:
    """Check that a numeric array is non-null and contains no null, NaN or infinite elements."""
    doubles = values.cast("array<double>")
    # array_contains returns null, not false, when nothing matches but an element is null.
    non_finite_checks = (
        array_contains(doubles, value) for value in (math.nan, math.inf, -math.inf)
    )
    return reduce(or_, non_finite_checks).eqNullSafe(False)


def sigmoid(margin: Column) -> Column:
    """Apply the logistic function. Extreme margins saturate to exactly 0 or 1."""
    return 1.0 / (1.0 + exp(-margin))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute the log loss of ``sigmoid(margin)`` against a label in [0, 1] without overflow."""
    return greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin))) - label * margin


def fast_round(value: Column, decimals: int) -> Column:
    """Round like ``F.round``, using its slow decimal path only for near-ties and huge values."""
    scaled = value * 10.0**decimals
    use_fast_path = (F.abs(scaled - rint(scaled)) < 0.49) & (F.abs(scaled) < 2.0**40)
    # Adding zero normalizes -0.0 to 0.0.
    rounded = rint(scaled) / 10.0**decimals + 0.0
    return when(use_fast_path, rounded).otherwise(F.round(value, decimals))


def array_dot_sql(array: str, weights: Sequence[float]) -> str:
    """Build SQL for an array's dot product with constant weights. Invalid arrays yield null."""
    if len(weights) <= MAX_UNROLLED_WIDTH:
        elements = [f"get({array}, {index})" for index in range(len(weights))]
        product = dot_product_sql(elements, map(double, weights))
    else:
        terms = f"zip_with({array}, array({', '.join(map(double, weights))}), (v, w) -> v * w)"
        product = f"aggregate({terms}, 0D, (total, term) -> total + term)"
    checks = [
        f"NOT array_contains({array}, double('{value}'))"
        for value in ("nan", "inf", "-inf")
    ]
    return f"CASE WHEN size({array}) = {len(weights)} AND {' AND '.join(checks)} THEN {product} END"


class VectorColumn:
    """A common interface for columns of numeric arrays, dense ML vectors or sparse ML vectors.

    ``values`` holds the stored elements as doubles, ``indices`` their positions (null unless the
    vector is sparse) and ``size`` the length of the vector.
    """

    def __init__(self, df: DataFrame, name: str):
        if name not in df.columns:
            raise ValueError(f"there is no column {name!r} among {df.columns}")
        dtype = df.schema[name].dataType
        self._name = name
        self._column = col(quoted(name))
        self._is_array = isinstance(dtype, ArrayType) and isinstance(
            dtype.elementType, NumericType
        )
        if self._is_array:
            self.values = self._column.cast("array<double>")
            self.indices = lit(None).cast("array<int>")
            self.size = array_size(self._column)
        elif isinstance(dtype, VectorUDT):
            vector_struct = unwrap_udt(self._column)
            self.values = vector_struct["values"]
            self.indices = vector_struct["indices"]
            self.size = coalesce(vector_struct["size"], array_size(self.values))
        else:
            raise TypeError(
                f"column {name!r} must hold numeric vectors, not {dtype.simpleString()}"
            )

    def is_valid(self, width: int) -> Column:
        """Check that the vector has exactly ``width`` elements, all finite. Never returns null."""
        return self.size.eqNullSafe(width) & all_finite(self.values)

    def parts_where(self, condition: Column) -> list[Column]:
        """Return ``values`` and ``indices`` for Python workers, empty unless ``condition`` is true.

        Neither is ever null: Spark takes quadratic time to convert consecutive null arrays to Arrow.
        """
        return [
            coalesce(when(condition, column), F.array()).alias(name)
            for name, column in (("values", self.values), ("indices", self.indices))
        ]

    def dense(self) -> Column:
        """Return the vector as a dense array of doubles."""
        if self._is_array:
            return self.values
        return when(self.indices.isNull(), self.values).otherwise(
            vector_to_array(self._column)
        )

    def elements(self, width: int) -> list[Column]:
        """Return the first ``width`` elements as separate columns. Missing elements are null."""
        dense = self.dense()
        return [get(dense, index) for index in range(width)]

    def dot(self, weights: Sequence[float]) -> Column:
        """Return the dot product with constant weights, or null if the vector is invalid."""
        if self._is_array:
            return expr(array_dot_sql(quoted(self._name), weights))
        weight_array = array_literal(map(float, weights))
        terms = transform(
            self.values,
            lambda value, i: value * weight_array[coalesce(self.indices[i], i)],
        )
        product = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
        return when(self.is_valid(len(weights)), product)
