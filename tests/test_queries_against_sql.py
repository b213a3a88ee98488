"""Check SQL-expressible queries against DuckDB on the provided, edge-case and empty tables."""

import re

import pytest

from tallyfit.plans import (
    artists,
    artists_sql,
    comments,
    comments_sql,
    embeddings,
    embeddings_sql,
    estimators,
    estimators_sql,
    prices,
    prices_sql,
    strength,
    strength_sql,
)
from tests.support import assert_matches_sql, physical_plan, write_tables

REFERENCE_SQL = {
    prices.price_strict_check_job: prices_sql.PRICE_STRICT_CHECK,
    prices.listing_csv_ingest: prices_sql.LISTING_INGEST,
    prices.price_file_moments: prices_sql.PRICE_FILE_MOMENTS,
    prices.merge_price_summaries: prices_sql.MERGED_PRICE_SUMMARIES,
    prices.price_history_merge: prices_sql.PRICE_HISTORY,
    prices.price_moments_rollup: prices_sql.PRICE_ROLLUP,
    prices.price_variance_decomposition: prices_sql.PRICE_VARIANCE_DECOMPOSITION,
    prices.price_running_moments: prices_sql.PRICE_RUNNING_MOMENTS,
    prices.price_summary_upsert: prices_sql.HOST_PRICE_SUMMARIES,
    prices.price_outliers_by_host: prices_sql.PRICE_OUTLIERS_BY_HOST,
    artists.top_artist: artists_sql.TOP_ARTIST,
    artists.top_tag: artists_sql.TOP_TAG,
    artists.top_artists_of_top_tags: artists_sql.TOP_ARTISTS_OF_TOP_TAGS,
    artists.top_artists_per_tag: artists_sql.TOP_ARTISTS_PER_TAG,
    artists.top_countries: artists_sql.TOP_COUNTRIES,
    artists.artist_tags: artists_sql.ARTIST_TAGS,
    artists.tag_counts: artists_sql.TAG_COUNTS,
    artists.artists_ranked_by_listeners: artists_sql.ARTISTS_RANKED_BY_LISTENERS,
    artists.top_tags_per_country: artists_sql.TOP_TAGS_PER_COUNTRY,
    artists.tag_listener_moments: artists_sql.TAG_LISTENER_MOMENTS,
    artists.related_tags: artists_sql.RELATED_TAGS,
    artists.artist_csv_audit: artists_sql.ARTIST_EXPORT_AUDIT,
    artists.artists_upsert: artists_sql.UPSERTED_ARTISTS,
    comments.label_describe: comments_sql.LABEL_STATISTICS,
    comments.evaluation_set: comments_sql.EVALUATION_SET,
    comments.comment_tokens: comments_sql.COMMENT_TOKENS,
    comments.hashed_term_counts: comments_sql.HASHED_TERM_COUNTS,
    comments.idf_weights: comments_sql.IDF_WEIGHTS,
    comments.tfidf_features: comments_sql.TFIDF_FEATURES,
    comments.word_vocabulary: comments_sql.WORD_VOCABULARY,
    comments.hash_collision_report: comments_sql.HASH_COLLISIONS,
    comments.label_top_terms: comments_sql.LABEL_TOP_TERMS,
    strength.assemble_training_vectors: strength_sql.TRAINING_VECTORS,
    strength.assign_folds: strength_sql.FOLD_ASSIGNMENT,
    strength.gram_matrix: strength_sql.GRAM_MATRIX,
    embeddings.wide_gram_matrix: embeddings_sql.WIDE_GRAM_MATRIX,
    embeddings.wide_vector_moments: embeddings_sql.WIDE_VECTOR_MOMENTS,
    estimators.linear_predict: estimators_sql.LINEAR_PREDICTIONS,
    estimators.logistic_predict: estimators_sql.LOGISTIC_PROBABILITIES,
    estimators.sql_model_scores: estimators_sql.SEGMENT_SCORES,
    estimators.mean_gradient: estimators_sql.MEAN_GRADIENTS,
    estimators.roc_auc_by_segment: estimators_sql.ROC_AUC_BY_SEGMENT,
    estimators.roc_curve: estimators_sql.ROC_CURVE,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_without_row_udf_or_cross_join(spark, tables, query):
    result = query(spark, tables)
    assert not re.search(
        "BatchEvalPython|CartesianProduct|NestedLoopJoin", physical_plan(result)
    )
    assert_matches_sql(result, REFERENCE_SQL[query], tables)


@parametrize_queries
def test_matches_sql_on_edge_case_tables(spark, awkward_tables, query):
    assert_matches_sql(
        query(spark, awkward_tables), REFERENCE_SQL[query], awkward_tables
    )


@parametrize_queries
def test_empty_tables(spark, empty_tables, query):
    if query is strength.assign_folds:
        with pytest.raises(ValueError, match="cannot split 0 usable rows"):
            query(spark, empty_tables)
    else:
        assert_matches_sql(
            query(spark, empty_tables), REFERENCE_SQL[query], empty_tables
        )


@pytest.mark.parametrize(
    "query", [artists.top_artists_of_top_tags, artists.top_artists_per_tag]
)
def test_top_n_prefilter_keeps_all_candidates_with_ties_and_duplicates(
    spark, tmp_path, query
):
    rows = [
        {
            "mbid": str(i),
            "artist_lastfm": f"name{i % 700}" if i % 50 else None,
            "tags_lastfm": "niche;broad" if i % 9 < 3 else "broad",
            "listeners_lastfm": i % 9 * 10 if i % 11 else None,
        }
        for i in range(3000)
    ]
    top_artist = {**rows[1], "mbid": "star", "listeners_lastfm": 999}
    folder = write_tables(tmp_path, artists=rows + [top_artist] * 1500)
    ranked_df = query(spark, folder)
    assert re.search(r"listeners_lastfm#\d+ >= ", physical_plan(ranked_df))
    assert_matches_sql(ranked_df, REFERENCE_SQL[query], folder)
