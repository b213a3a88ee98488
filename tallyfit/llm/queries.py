"""Named queries over the corpus tables, using the production settings.

Each query takes a Spark session and ``sf_dir``, the directory containing the ``documents``,
``pages``, ``labels`` and ``benchmark`` Parquet tables.
"""

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, when

from tallyfit.llm import archives, token_counts
from tallyfit.llm.decontamination import TemplateMatcher
from tallyfit.llm.language_model import train_language_model
from tallyfit.llm.main_text import fit_content_model
from tallyfit.llm.mixing import MixPlan, Source, mix_sources
from tallyfit.llm.near_duplicates import MinHash
from tallyfit.llm.quality import OrdinalModel, fit_ordinal
from tallyfit.llm.rows import select_texts_with_id, read_table
from tallyfit.llm.url_filter import ALLOW, BLOCK, classify_urls
from tallyfit.sources.storage import create_scratch_folder
from tallyfit.sources.tables import create_small_dataframe

# Quality grades for labeled documents, from worst to best.
TOXIC, POOR, CLEAN = range(3)

# URL filter rules for the crawl, as (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

# Mixing weights, assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def build_standard_mix(docs: DataFrame) -> MixPlan:
    """Build a mix 1.5 times the size of the corpus, with at most two epochs per source."""

    def assign_weights(sources: Sequence[Source]) -> dict[Source, float]:
        return dict(zip(sources, cycle(SOURCE_WEIGHTS)))

    return mix_sources(docs, assign_weights, total_share=1.5, max_epochs=2)


def fit_quality_model(spark: SparkSession, sf_dir: str) -> OrdinalModel:
    """Fit the classifier on ``labels``, skipping rows whose nulls make the grade ambiguous."""
    grade = (
        when(col("toxic") == 1, TOXIC)
        .when((col("toxic") == 0) & (col("quality") == 0), POOR)
        .when((col("toxic") == 0) & (col("quality") == 1), CLEAN)
    )
    labels = read_table(spark, sf_dir, "labels").select("doc_id", grade.alias("grade"))
    return fit_ordinal(
        read_table(spark, sf_dir, "documents"), labels, n_grades=CLEAN + 1
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word count, source size and target, and words used in the mix."""
    usage = build_standard_mix(read_table(spark, sf_dir, "documents")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, by a direct rule match or via an alias."""
    rules = create_small_dataframe(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return classify_urls(read_table(spark, sf_dir, "pages"), rules)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability and perplexity, holding out 10% from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 10 == 0
    model = train_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the matched item and its position."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return TemplateMatcher().report(docs, benchmark)


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the packages back, and summarize each page's record and payload."""
    pages = read_table(spark, sf_dir, "pages")
    packages = archives.write_packages(pages, create_scratch_folder(spark, "archives"))
    return archives.summarize_payloads(
        archives.read_records(archives.locate_records(packages))
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by word bigrams and flag the one to keep in each cluster."""
    return MinHash(shingle_words=2).components(read_table(spark, sf_dir, "documents"))


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and ``keep`` flag."""
    texts = select_texts_with_id(read_table(spark, sf_dir, "documents"))
    return fit_quality_model(spark, sf_dir).rate(texts, min_grade=CLEAN).drop("text")


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page and add its length in code points."""
    pages = read_table(spark, sf_dir, "pages")
    texts = fit_content_model(pages).extract(pages)
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def token_totals(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    docs = read_table(spark, sf_dir, "documents")
    prefix_counts = token_counts.compute_prefix_token_counts(
        docs, tokenizer_file, keep_text=False
    )
    totals = prefix_counts.select(
        "doc_id", "n_bytes", token_counts.prefix_token_count().alias("n_tokens")
    )
    return totals.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)
