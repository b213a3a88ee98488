"""DuckDB SQL equivalents of the price queries."""

from tallyfit.plans.parsing_sql import decimal_sql

PRICED_LISTINGS = f"""
    SELECT * FROM (SELECT * REPLACE ({decimal_sql("price")} AS price) FROM listings)
    WHERE price IS NOT NULL
"""

STATISTICS = (
    "count(price) AS n_prices, avg(price) AS mean_price, var_samp(price) AS var_sample"
)

_RECORD_FIELDS = """
    SELECT *, list_transform(
        regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM listing_csv WHERE record <> ''
"""

TENTH_FIELD_PRICES = (
    f"SELECT file_id, {decimal_sql('fields[10]')} AS price FROM ({_RECORD_FIELDS})"
)

_RECORDS_WITH_HEADER = f"""
    SELECT *, {decimal_sql("fields[list_position(names, 'price')]")} AS price
    FROM (SELECT *, row_number() OVER file = 1 AS is_header,
                 first(record) OVER file AS header, first(fields) OVER file AS names
          FROM ({_RECORD_FIELDS})
          WINDOW file AS (PARTITION BY file_id ORDER BY record_id))
"""

_CHUNKS = rf"""
    SELECT district, n, mean, variance,
           coalesce(len(words) = 3 AND n >= 1 AND n = floor(n) AND mean IS NOT NULL
                    AND variance >= 0, false) AS valid
    FROM (SELECT *, {decimal_sql("words[1]")} AS n, {decimal_sql("words[2]")} AS mean,
                 {decimal_sql("words[3]")} AS variance
          FROM (SELECT DISTINCT *, regexp_extract_all(summary_line, '[^ \t\r\n]+|[\r\n]') AS words
                FROM price_summaries))
"""

PRICE_STRICT_CHECK = f"""
    WITH files AS (
        SELECT file_id, bool_or(list_contains(names, 'price')) AS named,
               min(record_id) FILTER (NOT is_header AND price IS NULL) AS bad, {STATISTICS}
        FROM ({_RECORDS_WITH_HEADER}) GROUP BY file_id)
    SELECT file_id,
           CASE WHEN NOT named THEN 'no_price_column'
                WHEN bad IS NOT NULL THEN 'bad_value' ELSE 'ok' END AS status,
           CASE WHEN named THEN bad END AS first_bad_record_id,
           CASE WHEN status = 'ok' THEN n_prices END AS n_prices,
           CASE WHEN status = 'ok' THEN mean_price END AS mean_price,
           CASE WHEN status = 'ok' THEN var_sample END AS var_sample
    FROM files
"""

PRICE_CROSS_CHECK = f"""
    WITH files AS ({PRICE_STRICT_CHECK}),
    counts AS (SELECT count(*) FILTER (status = 'ok') AS n_accepted,
                      count(*) FILTER (status <> 'ok') AS n_refused FROM files),
    accepted AS (SELECT file_id FROM files WHERE status = 'ok')
    SELECT 'by_name' AS method, * FROM counts, (
        SELECT {STATISTICS} FROM ({_RECORDS_WITH_HEADER}) JOIN accepted USING (file_id))
    UNION ALL SELECT 'by_position', * FROM counts, (
        SELECT {STATISTICS} FROM ({TENTH_FIELD_PRICES}) JOIN accepted USING (file_id))
"""

LISTING_INGEST = f"""
    SELECT record_id, file_id,
           CASE WHEN NOT list_has_all(names, ['title', 'district', 'price']) THEN 'bad_header'
                WHEN record = header THEN 'repeated_header'
                WHEN len(fields) <> len(names) THEN 'field_count'
                WHEN price IS NULL THEN 'bad_price' ELSE 'ok' END AS status,
           if(status = 'ok', nullif(fields[list_position(names, 'title')], ''), NULL) AS title,
           if(status = 'ok', nullif(fields[list_position(names, 'district')], ''), NULL)
               AS district,
           if(status = 'ok', price, NULL) AS price
    FROM ({_RECORDS_WITH_HEADER}) WHERE NOT is_header
"""

PRICE_FILE_MOMENTS = f"""
    SELECT file_id, count(price) AS n_prices, avg(price) AS mean_price,
           coalesce(var_pop(price) * count(price), 0) AS m2, var_samp(price) AS var_sample
    FROM ({TENTH_FIELD_PRICES}) GROUP BY file_id
"""

MERGED_PRICE_SUMMARIES = f"""
    WITH chunks AS ({_CHUNKS}),
    scoped AS (
        SELECT false AS is_total, * FROM chunks
        UNION ALL SELECT true, * REPLACE (NULL AS district) FROM chunks
        UNION ALL SELECT true, NULL, NULL, NULL, NULL, NULL),
    centred AS (
        SELECT *, sum(n * mean) FILTER (valid) OVER scope / sum(n) FILTER (valid) OVER scope AS mu
        FROM scoped WINDOW scope AS (PARTITION BY is_total, district))
    SELECT is_total, district,
           count(*) FILTER (valid) AS n_chunks, count(*) FILTER (NOT valid) AS n_invalid,
           coalesce(sum(n) FILTER (valid), 0)::BIGINT AS n_prices, max(mu) AS mean_price,
           sum((n - 1) * variance + n * (mean - mu) ** 2) FILTER (valid)
               / nullif(n_prices - 1, 0) AS var_sample
    FROM centred GROUP BY is_total, district
"""

PRICE_HISTORY = f"""
    WITH parts AS (
        SELECT district, n, mean, variance, true AS archived FROM ({_CHUNKS}) WHERE valid
        UNION ALL SELECT district, 1, price, 0, false FROM ({PRICED_LISTINGS})),
    centred AS (
        SELECT *, sum(n * mean) OVER place / sum(n) OVER place AS mu
        FROM parts WINDOW place AS (PARTITION BY district))
    SELECT district, sum(if(archived, n, 0))::BIGINT AS n_archived,
           count(*) FILTER (NOT archived) AS n_current, max(mu) AS mean_price,
           sum((n - 1) * variance + n * (mean - mu) ** 2) / nullif(sum(n) - 1, 0) AS var_sample
    FROM centred GROUP BY district
"""

PRICE_ROLLUP = f"""
    SELECT (3 - grouping(district) - grouping(neighbourhood) - grouping(room_type))::INT AS depth,
           district, neighbourhood, room_type, {STATISTICS}
    FROM ({PRICED_LISTINGS})
    GROUP BY ROLLUP (district, neighbourhood, room_type) HAVING count(*) > 0
"""

PRICE_VARIANCE_DECOMPOSITION = f"WITH prices AS ({PRICED_LISTINGS})" + " UNION ALL ".join(
    f"""
    SELECT '{factor}' AS factor, count(DISTINCT [{factor}]) AS n_groups,
           avg((price - group_mean) ** 2) AS var_within, var_pop(group_mean) AS var_between,
           var_between / nullif(var_within + var_between, 0) AS explained
    FROM (SELECT *, avg(price) OVER (PARTITION BY {factor}) AS group_mean FROM prices)
    """ for factor in ("district", "neighbourhood", "room_type", "host_id")
)

PRICE_RUNNING_MOMENTS = f"""
    SELECT neighbourhood, observed_day, count(*) OVER one_day AS n_day,
           count(*) OVER so_far AS n_prices, avg(price) OVER so_far AS mean_price,
           var_samp(price) OVER so_far AS var_sample
    FROM (SELECT *, make_timestamp(epoch_us(observed_at))::DATE AS observed_day
          FROM ({PRICED_LISTINGS}) WHERE observed_at IS NOT NULL)
    WINDOW so_far AS (PARTITION BY neighbourhood ORDER BY observed_day),
           one_day AS (PARTITION BY neighbourhood, observed_day)
    QUALIFY row_number() OVER one_day = 1
"""

HOST_PRICE_SUMMARIES = f"""
    SELECT host_id,
           count(DISTINCT date_trunc('month', make_timestamp(epoch_us(received_at))))
               AS n_deliveries,
           {STATISTICS}
    FROM ({PRICED_LISTINGS}) WHERE host_id IS NOT NULL GROUP BY host_id
"""

PRICE_OUTLIERS_BY_HOST = f"""
    SELECT listing_id, host_id, price, avg(price) OVER host AS host_mean,
           (price - avg(price) OVER host) / nullif(stddev_samp(price) OVER host, 0) AS z_score
    FROM ({PRICED_LISTINGS}) WHERE host_id IS NOT NULL
    WINDOW host AS (PARTITION BY host_id)
    QUALIFY round(abs(z_score), 6) > 3
"""
