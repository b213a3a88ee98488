"""The artist queries in DuckDB SQL."""

from tallyfit.plans.parsing_sql import integer_sql

_EXPLODED_TAGS = """
    SELECT *, unnest(tags) AS tag, generate_subscripts(tags, 1)::INT AS position
    FROM (SELECT *, [trim(piece, ' ') FOR piece IN string_split(tags_lastfm, ';')
                     IF trim(piece, ' ') <> ''] AS tags
          FROM artists)
"""

EXPORT_FIELDS = r"""
    SELECT *, [nullif(nullif(piece, ''), '\N') FOR piece IN string_split(line, ',')] AS f,
           row_number() OVER file = 1 AS is_header, first(line) OVER file AS header
    FROM artist_csv WINDOW file AS (PARTITION BY file_id ORDER BY line_id)
"""

TYPED_FIELDS = f"""
    f[1] AS mbid, f[2] AS artist_mb, f[3] AS artist_lastfm, f[4] AS country_mb,
    f[5] AS country_lastfm, f[6] AS tags_mb, f[7] AS tags_lastfm,
    {integer_sql("f[8]")} AS listeners_lastfm, {integer_sql("f[9]")} AS scrobbles_lastfm,
    CASE lower(f[10]) WHEN 'true' THEN true WHEN 'false' THEN false END AS ambiguous_artist
"""

LATEST_EXPORT_LINES = f"""
    SELECT {TYPED_FIELDS} FROM ({EXPORT_FIELDS}) WHERE len(f) = 10 AND f[1] <> 'mbid'
    QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY exported_at DESC, line_id DESC) = 1
"""

_BY_LISTENERS = "ORDER BY listeners DESC NULLS LAST, artist NULLS LAST"

TOP_ARTIST = """
    SELECT artist_lastfm, scrobbles_lastfm FROM artists
    ORDER BY scrobbles_lastfm DESC NULLS LAST, artist_lastfm NULLS LAST LIMIT 1
"""

TAG_COUNTS = f"""
    SELECT tag, count(*) AS n_uses, count(DISTINCT mbid) AS n_artists,
           row_number() OVER (ORDER BY count(*) DESC, tag) AS rank
    FROM ({_EXPLODED_TAGS}) GROUP BY tag
"""

TOP_TAG = f"SELECT tag, n_uses FROM ({TAG_COUNTS}) WHERE rank = 1"

TOP_TEN_TAGS = (
    f"SELECT rank::INT AS rank, tag, n_uses FROM ({TAG_COUNTS}) WHERE rank <= 10"
)

TOP_ARTISTS_OF_TOP_TAGS = f"""
    SELECT (row_number() OVER ({_BY_LISTENERS}))::INT AS rank, artist, listeners
    FROM (SELECT DISTINCT artist_lastfm AS artist, listeners_lastfm AS listeners
          FROM ({_EXPLODED_TAGS}) WHERE tag IN (SELECT tag FROM ({TOP_TEN_TAGS})))
    QUALIFY rank <= 20
"""

TOP_ARTISTS_PER_TAG = f"""
    SELECT tag, tag_rank,
           (row_number() OVER (PARTITION BY tag {_BY_LISTENERS}))::INT AS artist_rank,
           artist, listeners
    FROM (SELECT DISTINCT tag, rank AS tag_rank, artist_lastfm AS artist,
                 listeners_lastfm AS listeners
          FROM ({_EXPLODED_TAGS}) JOIN ({TOP_TEN_TAGS}) USING (tag))
    QUALIFY artist_rank <= 20
"""

TOP_COUNTRIES = """
    SELECT (row_number() OVER (ORDER BY listeners DESC NULLS LAST, country_lastfm))::INT AS rank, *
    FROM (SELECT country_lastfm, sum(listeners_lastfm)::BIGINT AS listeners
          FROM artists WHERE country_lastfm <> '' GROUP BY country_lastfm)
    QUALIFY rank <= 20
"""

ARTIST_TAGS = f"SELECT mbid, position, tag FROM ({_EXPLODED_TAGS})"

ARTISTS_RANKED_BY_LISTENERS = f"""
    SELECT row_number() OVER ({_BY_LISTENERS}) AS rank, artist, listeners
    FROM (SELECT DISTINCT artist_lastfm AS artist, listeners_lastfm AS listeners FROM artists)
"""

TOP_TAGS_PER_COUNTRY = f"""
    SELECT country_lastfm,
           (row_number() OVER (PARTITION BY country_lastfm ORDER BY n_uses DESC, tag))::INT AS rank,
           tag, n_uses, n_uses / sum(n_uses) OVER (PARTITION BY country_lastfm) AS share
    FROM (SELECT country_lastfm, tag, count(*) AS n_uses
          FROM ({_EXPLODED_TAGS}) WHERE country_lastfm <> '' GROUP BY ALL)
    QUALIFY rank <= 10
"""

TAG_LISTENER_MOMENTS = f"""
    SELECT tag, count(*) AS n_artists, count(listeners) AS n_known,
           sum(listeners)::BIGINT AS total_listeners, avg(listeners) AS mean_listeners,
           var_samp(listeners) AS var_listeners
    FROM (SELECT DISTINCT mbid, tag, listeners_lastfm AS listeners FROM ({_EXPLODED_TAGS})) GROUP BY tag
"""

RELATED_TAGS = f"""
    WITH carried AS (SELECT DISTINCT mbid, tag FROM ({_EXPLODED_TAGS}))
    SELECT a.tag,
           (row_number() OVER (PARTITION BY a.tag ORDER BY count(*) DESC, b.tag))::INT AS rank,
           b.tag AS related_tag, count(*) AS n_shared
    FROM carried a JOIN carried b ON a.mbid = b.mbid AND a.tag <> b.tag
    GROUP BY a.tag, b.tag QUALIFY rank <= 10
"""

ARTIST_EXPORT_AUDIT = f"""
    SELECT file_id, count(class) AS n_lines,
           count(*) FILTER (class = 1) AS n_blank, count(*) FILTER (class = 2) AS n_header,
           count(*) FILTER (class = 3) AS n_short, count(*) FILTER (class = 4) AS n_shifted,
           count(*) FILTER (class = 5) AS n_no_id, count(*) FILTER (class = 6) AS n_bad_value,
           count(*) FILTER (class = 7) AS n_clean
    FROM (SELECT file_id, {TYPED_FIELDS},
                 CASE WHEN is_header THEN NULL
                      WHEN coalesce(line, '') = '' THEN 1
                      WHEN line = header THEN 2
                      WHEN len(f) < 10 THEN 3
                      WHEN len(f) > 10 THEN 4
                      WHEN mbid IS NULL THEN 5
                      WHEN f[8] IS NOT NULL AND listeners_lastfm IS NULL
                        OR f[9] IS NOT NULL AND scrobbles_lastfm IS NULL
                        OR f[10] IS NOT NULL AND ambiguous_artist IS NULL THEN 6
                      ELSE 7 END AS class
          FROM ({EXPORT_FIELDS}))
    GROUP BY file_id
"""

UPSERTED_ARTISTS = f"""
    WITH newest AS ({LATEST_EXPORT_LINES})
    SELECT *, if(mbid IN (SELECT mbid FROM artists), 'updated', 'inserted') AS origin FROM newest
    UNION ALL
    SELECT DISTINCT *, 'kept' FROM artists WHERE mbid NOT IN (SELECT mbid FROM newest)
"""
