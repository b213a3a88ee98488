"""The comment queries in DuckDB SQL."""

from tallyfit.plans.parsing_sql import integer_sql
from tallyfit.sources.tables import LABELS

INTEGER_LABELS = ", ".join(
    f"""{integer_sql(f"trim({name}, ' ')")} AS {name}""" for name in LABELS
)

_COMMENTS = """
    SELECT *, [word FOR word IN words
               IF word NOT IN ('http', 'https', 'amp', 'rt', 't', 'c', 'the')] AS tokens
    FROM (SELECT *, regexp_extract_all(lower(coalesce(comment_text, '')), '[a-z0-9_]+') AS words
          FROM (SELECT 'train' AS dataset, * FROM comments_train
                UNION ALL BY NAME SELECT 'test' AS dataset, * FROM comments_test))
"""


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value})::UBIGINT * {factor}::UBIGINT % 4294967296::UBIGINT)"


def _rotate_left(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 2**bits)} + ({value} >> {32 - bits}))"


def _murmur3_mix(block: str) -> str:
    return _multiply_uint32(
        _rotate_left(_multiply_uint32(block, 0xCC9E2D51), 15), 0x1B873593
    )


# Hash each token occurrence with signed MurmurHash3 x86-32, seed 42. Tokens are ASCII.
_HASHED_TOKENS = f"""
    WITH tokens AS (SELECT dataset, id, unnest(tokens) AS term FROM ({_COMMENTS})),
    blocks AS (
        SELECT term, [list_sum([ascii(term[4 * b + i + 1]) * (1::BIGINT << (8 * i))
                                FOR i IN range(4)])::UBIGINT
                      FOR b IN range(length(term) // 4 + 1)] AS blocks
        FROM (SELECT DISTINCT term FROM tokens)),
    mixed AS (SELECT term, [{_murmur3_mix("k")} FOR k IN blocks] AS ks FROM blocks),
    body AS (
        SELECT term, ks, list_reduce(list_prepend(42::UBIGINT, ks[:-2]),
            lambda h, k: {_multiply_uint32(f"{_rotate_left('xor(h, k)', 13)} * 5 + {0xE6546B64}", 1)}) AS h0
        FROM mixed),
    hashes AS (
        SELECT term, xor(xor(h0, ks[-1]), length(term)::UBIGINT) AS h1,
               {_multiply_uint32("xor(h1, h1 >> 16)", 0x85EBCA6B)} AS h2,
               {_multiply_uint32("xor(h2, h2 >> 13)", 0xC2B2AE35)} AS h3,
               xor(h3, h3 >> 16)::BIGINT AS h4
        FROM body)
    SELECT dataset, id, term, if(h4 < 2147483648, h4, h4 - 4294967296) AS hash
    FROM tokens JOIN hashes USING (term)
"""

_TERM_COUNTS = f"""
    SELECT dataset, id, ((hash % 1000 + 1000) % 1000)::INT AS bucket, count(*)::INT AS tf
    FROM ({_HASHED_TOKENS}) GROUP BY ALL
"""

LABEL_STATISTICS = " UNION ALL ".join(f"""
    SELECT '{name}' AS label, count(*) AS n_rows, count({name}) AS n_values,
           avg({name}) AS mean_value, stddev_samp({name}) AS stddev_value,
           min({name}) AS min_value, max({name}) AS max_value
    FROM (SELECT {INTEGER_LABELS} FROM comments_train)
    """ for name in LABELS)

EVALUATION_SET = f"""
    SELECT * FROM (SELECT id, comment_text, {INTEGER_LABELS}
                   FROM comments_test JOIN comments_test_labels USING (id))
    WHERE toxic <> -1
"""

COMMENT_TOKENS = f"""
    SELECT id, len(words)::INT AS n_words, len(tokens)::INT AS n_tokens,
           coalesce(array_to_string(tokens, ' '), '') AS tokens
    FROM ({_COMMENTS}) WHERE dataset = 'train'
"""

HASHED_TERM_COUNTS = (
    f"SELECT id, bucket, tf FROM ({_TERM_COUNTS}) WHERE dataset = 'train'"
)

IDF_WEIGHTS = f"""
    SELECT bucket::INT AS bucket, df,
           if(df < 5, 0, ln(((SELECT count(*) FROM comments_train) + 1) / (df + 1))) AS idf
    FROM (SELECT bucket, count(id) AS df
          FROM range(1000) AS buckets(bucket) LEFT JOIN ({HASHED_TERM_COUNTS}) USING (bucket)
          GROUP BY bucket)
"""

TFIDF_FEATURES = f"""
    SELECT dataset, id, bucket, tf * idf AS weight
    FROM ({_TERM_COUNTS}) JOIN ({IDF_WEIGHTS}) USING (bucket) WHERE idf <> 0
"""

WORD_VOCABULARY = f"""
    SELECT word, count(*) AS n_uses, count(DISTINCT id) AS n_comments,
           row_number() OVER (ORDER BY count(*) DESC, word) - 1 AS word_index
    FROM (SELECT id, unnest(tokens) AS word FROM ({_COMMENTS}) WHERE dataset = 'train')
    GROUP BY word HAVING count(*) >= 5
"""

HASH_COLLISIONS = f"""
    SELECT n_buckets, ((hash % n_buckets + n_buckets) % n_buckets)::INT AS bucket,
           count(*) AS n_terms, sum(uses)::BIGINT AS n_uses,
           first(term ORDER BY uses DESC, term) AS top_term, max(uses) / sum(uses) AS top_share
    FROM (SELECT *, unnest([100, 1000]) AS n_buckets
          FROM (SELECT term, hash, count(*) AS uses
                FROM ({_HASHED_TOKENS}) WHERE dataset = 'train' GROUP BY ALL))
    GROUP BY ALL
"""

LABEL_TOP_TERMS = f"""
    WITH answers AS (
        SELECT tokens, unnest({list(LABELS)}) AS label, unnest([{", ".join(LABELS)}]) AS answer
        FROM ({_COMMENTS}) WHERE dataset = 'train'),
    terms AS (
        SELECT label, term, count(*) AS n_comments, count(*) FILTER (answer = '1') AS n_positive,
               n_positive / n_comments AS positive_share
        FROM (SELECT *, unnest(list_distinct(tokens)) AS term FROM answers)
        WHERE answer IN ('0', '1') GROUP BY label, term)
    SELECT label, (row_number() OVER (PARTITION BY label
                       ORDER BY positive_share DESC, n_comments DESC, term))::INT AS rank,
           term, n_comments, n_positive, positive_share
    FROM terms WHERE n_comments >= 5 AND n_positive >= 1 QUALIFY rank <= 20
"""
