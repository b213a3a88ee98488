"""Tokenization and hashed TF-IDF features, computed entirely in the JVM."""

import re
from typing import Any, NamedTuple, Self

import numpy as np
from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import ElementwiseProduct, HashingTF, RegexTokenizer
from pyspark.ml.linalg import Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasNumFeatures, HasOutputCol
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    coalesce,
    explode,
    inline,
    lit,
    size,
    unwrap_udt,
)

from tallyfit.ml.persistence import StoredSettings
from tallyfit.sources.tables import create_small_dataframe

# URL and markup fragments, plus the uninformative "the". There are no other stop words.
STOP_WORDS = ("http", "https", "amp", "rt", "t", "c", "the")

N_BUCKETS = 1000
MIN_DOC_FREQ = 5

# Sentinel bucket added to every document, so the same aggregation also counts documents.
_TOTAL_DOCS_BUCKET = -1


class WordTokenizer(Transformer, HasInputCol, HasOutputCol, StoredSettings):
    """Lowercases text and extracts runs of word characters in order, dropping stop words.

    Null text produces no tokens. By default only ASCII letters, digits and underscores form words.
    """

    stopWords = Param(
        Params._dummy(), "stopWords", "words to drop", TypeConverters.toListString
    )
    wordCharacter = Param(
        Params._dummy(),
        "wordCharacter",
        r"regular expression for one character of a word, such as [\p{L}\d] for any script",
        TypeConverters.toString,
    )

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(
            inputCol="comment_text",
            outputCol="tokens",
            stopWords=list(STOP_WORDS),
            wordCharacter=r"\w",
        )
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        word_char = self.getOrDefault(self.wordCharacter)
        pattern = f"{word_char}+"
        if stop_words := self.getOrDefault(self.stopWords):
            # Exclude stop words in the regex to avoid a second stage that would copy every token.
            stop_pattern = "|".join(re.escape(word.lower()) for word in stop_words)
            pattern = f"(?<!{word_char})(?!(?:{stop_pattern})(?!{word_char})){pattern}"
        tokenizer = RegexTokenizer(
            inputCol="_text", outputCol=self.getOutputCol(), pattern=pattern, gaps=False
        )
        text = coalesce(self.getInputCol(), lit(""))
        return tokenizer.transform(dataset.withColumn("_text", text)).drop("_text")


def explode_tokens(tokens_col: str = "tokens") -> Column:
    """Explode a token array into one row per token.

    For a bare column, Catalyst would infer a non-empty filter and push it below the tokenizer,
    which then runs three times. Wrapping the column in any expression prevents this.
    """
    return explode(F.slice(tokens_col, 1, size(tokens_col)))


def build_hashing_tf(n_buckets: int = N_BUCKETS) -> HashingTF:
    """Build a stage that hashes ``tokens`` into ``term_counts`` with MurmurHash3.

    Its buckets differ from those produced by ``F.hash``.
    """
    return HashingTF(inputCol="tokens", outputCol="term_counts", numFeatures=n_buckets)


def explode_sparse_vector(vector_col: str) -> Column:
    """Explode a sparse ML vector into one (index, value) row per stored element."""
    vector_struct = unwrap_udt(vector_col)
    return inline(arrays_zip(vector_struct["indices"], vector_struct["values"]))


def compute_document_frequencies(
    hashed_df: DataFrame, tf_col: str = "term_counts"
) -> DataFrame:
    """Count documents per bucket for :class:`DocumentFrequencies`. Supports streaming input."""
    buckets = array_append(unwrap_udt(tf_col)["indices"], _TOTAL_DOCS_BUCKET)
    return hashed_df.select(explode(buckets).alias("bucket")).groupBy("bucket").count()


class DocumentFrequencies(NamedTuple):
    """Per-bucket document frequencies and the total number of documents, including empty ones."""

    per_bucket: np.ndarray
    n_documents: int

    @classmethod
    def collect(cls, counts_df: DataFrame, n_buckets: int) -> Self:
        """Collect :func:`compute_document_frequencies` output: at most ``n_buckets + 1`` rows."""
        table = counts_df.toArrow()
        counts = np.zeros(n_buckets + 1, np.int64)
        counts[table["bucket"].to_numpy()] = table["count"].to_numpy()
        return cls(counts[:n_buckets], int(counts[_TOTAL_DOCS_BUCKET]))

    def idf(self, min_doc_freq: int = MIN_DOC_FREQ) -> np.ndarray:
        """Return ``ln((n_documents + 1) / (df + 1))`` per bucket, or 0 if ``df < min_doc_freq``."""
        smoothed_idf = np.log((self.n_documents + 1) / (self.per_bucket + 1))
        return np.where(self.per_bucket >= min_doc_freq, smoothed_idf, 0.0)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return ``bucket``, ``df`` and ``idf`` for every bucket, including unused ones."""
        rows = zip(range(len(self.per_bucket)), self.per_bucket, self.idf())
        return create_small_dataframe(spark, rows, "bucket int, df bigint, idf double")


class BucketIdf(Estimator, HasInputCol, HasOutputCol, HasNumFeatures, StoredSettings):
    """Fits inverse document frequency weights for scaling hashed term counts.

    The weights match those of MLlib's ``IDF``, but come from a plain aggregation, which supports
    streaming updates and accepts an empty training set.
    """

    minDocFreq = Param(
        Params._dummy(),
        "minDocFreq",
        "fewest holders of a weighted bucket",
        TypeConverters.toInt,
    )

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(
            inputCol="term_counts",
            outputCol="features",
            numFeatures=N_BUCKETS,
            minDocFreq=MIN_DOC_FREQ,
        )
        self._set(**params)

    def count(self, dataset: DataFrame) -> DocumentFrequencies:
        """Compute document frequencies in a single pass over the training data."""
        counts_df = compute_document_frequencies(dataset, self.getInputCol())
        return DocumentFrequencies.collect(counts_df, self.getNumFeatures())

    def scaler(self, doc_freqs: DocumentFrequencies) -> ElementwiseProduct:
        """Build the fitted IDF stage from document frequencies. It keeps vectors sparse."""
        return ElementwiseProduct(
            scalingVec=Vectors.dense(doc_freqs.idf(self.getOrDefault(self.minDocFreq))),
            inputCol=self.getInputCol(),
            outputCol=self.getOutputCol(),
        )

    def _fit(self, dataset: DataFrame) -> ElementwiseProduct:
        return self.scaler(self.count(dataset))
