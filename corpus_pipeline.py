"""Build a training data mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Extra
columns are passed through regardless of name, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyfit.llm.decontamination import TemplateMatcher
from tallyfit.llm.near_duplicates import MinHash
from tallyfit.llm.queries import CLEAN, fit_quality_model, build_standard_mix
from tallyfit.llm.rows import read_table
from tallyfit.session import build_session
from tallyfit.sources.storage import ScratchTable


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely to be clean than low-quality or toxic.

    The quality model is trained on ``labels``. Documents with null text or no words are dropped.
    Rows are scored independently, so duplicates get the same result.
    """
    return fit_quality_model(spark, sf_dir).select(docs, min_grade=CLEAN)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (0.8 similarity on five-word shingles).

    Documents with null text or no words never match and are kept. Rows with a null id are
    dropped, and the rest are deduplicated by id.
    """
    return MinHash().deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, verbatim or with substituted values.

    Documents with null text or no words are kept. Rows with a null id are dropped, and rows with
    the same id are kept or dropped together.
    """
    return TemplateMatcher().decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the text chunks selected for the mix, with their document columns and shard.

    A chunk appears once for each epoch that selects it. A null source is treated as its own
    source. Rows with null text, no words or a null id are skipped, and documents are deduplicated
    by id.
    """
    return (
        build_standard_mix(docs)
        .texts(docs)
        .withColumn("n_chars", length("text").cast("bigint"))
    )


STAGES = [
    ("quality", keep_clean),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        output = ScratchTable(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.remove()
        docs, previous_output = output.rows, output
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables_dir", help="holds documents, labels and benchmark, in Parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables_dir).write.parquet(arguments.output)
