"""DuckDB SQL equivalents of the concrete strength queries that do not need a linear solver."""

from tallyfit.sources.tables import CONCRETE_FEATURES

_FEATURES = ", ".join(CONCRETE_FEATURES)

IS_USABLE = " AND ".join(
    f"isfinite({name})" for name in (*CONCRETE_FEATURES, "strength")
)

TRAINING_VECTORS = f"""
    SELECT row_id, [{_FEATURES}, 1e0] AS features, strength AS label
    FROM concrete_train WHERE {IS_USABLE}
"""

FOLD_ASSIGNMENT = f"""
    SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS position,
           least(position // (count(*) OVER () // 5), 4)::INT AS fold
    FROM concrete_train WHERE {IS_USABLE}
"""

GRAM_MATRIX = f"""
    WITH usable AS (SELECT [{_FEATURES}, strength] AS x FROM concrete_train WHERE {IS_USABLE})
    SELECT i::INT AS i, j::INT AS j,
           (SELECT coalesce(sum(x[i] * x[j]), 0) FROM usable) AS sum_product,
           (SELECT count(*) FROM usable) AS n_used
    FROM (SELECT i, unnest(range(i, 10)) AS j FROM range(1, 10) AS columns(i))
"""
