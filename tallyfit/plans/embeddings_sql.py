"""The wide-vector queries in DuckDB SQL."""

_VALID_EMBEDDINGS = """
    SELECT label, embedding::DOUBLE[] AS x FROM embeddings
    WHERE len(embedding) = 64 AND len([v FOR v IN embedding IF isfinite(v)]) = 64
"""

WIDE_GRAM_MATRIX = f"""
    WITH usable AS ({_VALID_EMBEDDINGS})
    SELECT i::INT AS i, j::INT AS j,
           (SELECT coalesce(sum(x[i] * x[j]), 0) FROM usable) AS sum_product,
           (SELECT count(*) FROM usable) AS n_used
    FROM (SELECT i, unnest(range(i, 65)) AS j FROM range(1, 65) AS elements(i))
"""

WIDE_VECTOR_MOMENTS = f"""
    SELECT label, position, count(*) AS n_vectors, avg(element) AS mean_value,
           var_samp(element) AS var_sample
    FROM (SELECT label, generate_subscripts(x, 1)::INT AS position, unnest(x) AS element
          FROM ({_VALID_EMBEDDINGS}))
    GROUP BY label, position
"""
