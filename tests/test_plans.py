"""Test the physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest

from tallyfit.plans import artists, comments, estimators, prices
from tests.support import physical_plan


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (artists.top_tag, "tags_lastfm:string"),
        (artists.top_countries, "country_lastfm:string,listeners_lastfm:int"),
        (prices.approx_price_quantiles, "district:string,price:string"),
        (comments.hash_collision_report, "comment_text:string"),
        (estimators.sql_model_scores, "segment:string,features:array<double>"),
    ],
)
def test_scan_prunes_unused_columns(spark, tables, query, columns):
    assert re.findall(
        r"ReadSchema: struct<(.*)>", physical_plan(query(spark, tables))
    ) == [columns]


@pytest.mark.parametrize(
    ("query", "costly", "times"),
    [
        (prices.price_moments_rollup, "RLIKE(", 1),
        (artists.top_tags_per_country, "regexp_extract_all(", 1),
        (comments.comment_tokens, "UDF(", 1),
        (comments.hashed_term_counts, "UDF(", 2),
        (comments.hash_collision_report, "UDF(coalesce(comment_text", 1),
        (estimators.roc_auc_by_segment, "round(", 1),
    ],
)
def test_filter_pushdown_does_not_duplicate_expensive_expressions(
    spark, tables, query, costly, times
):
    assert physical_plan(query(spark, tables)).count(costly) == times
