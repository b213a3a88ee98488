"""Command-line interface with subcommands for batch jobs, streaming jobs and named queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyfit.jobs import artists, flagging, prices, regression, toxicity
from tallyfit.ml.comment_models import HashedTfIdf, MeanWordVectors
from tallyfit.plans.catalog import discover_queries
from tallyfit.session import build_session
from tallyfit.sources import artist_exports, listing_exports
from tallyfit.sources.comment_files import read_comment_csv
from tallyfit.sources.listings import price_statistics
from tallyfit.sources.multiline_csv import read_records
from tallyfit.sources.tables import LABELS, store_result
from tallyfit.streaming.artists import CountryListeners, TopTags
from tallyfit.streaming.base import read_stream
from tallyfit.streaming.comments import IdfRefresh, LabelJoin
from tallyfit.streaming.models import CommentScoring, LeastSquaresRefresh, VectorScoring
from tallyfit.streaming.prices import DailyPrices, PriceMoments

STREAM_JOBS = {
    "price-moments": PriceMoments,
    "daily-prices": DailyPrices,
    "top-tags": TopTags,
    "country-listeners": CountryListeners,
    "label-join": LabelJoin,
    "idf": IdfRefresh,
    "least-squares": LeastSquaresRefresh,
    "vector-scoring": VectorScoring,
    "comment-scoring": CommentScoring,
}

_MAX_DISPLAY_ROWS = 50


def _price_check(
    spark: SparkSession, input_dir: str, output_dir: str, multi_line: bool
) -> DataFrame:
    """Accept or reject each listing export file by validating the price column in its header."""
    validated_files = listing_exports.validate_prices(
        read_records(spark, input_dir, multi_line)
    )
    report = validated_files.select(
        "file_id", "status", "first_bad_record_id", *price_statistics()
    )
    return store_result(report, f"{output_dir}/price_check")


def _listing_ingest(
    spark: SparkSession, input_dir: str, output_dir: str, multi_line: bool
) -> DataFrame:
    """Ingest listing exports into a typed table and quarantine invalid records."""
    records = read_records(spark, input_dir, multi_line)
    accepted, quarantine = prices.ingest_listings(records, output_dir)
    return (
        accepted.select("status")
        .union(quarantine.select("status"))
        .groupBy("status")
        .count()
    )


def _host_prices(
    spark: SparkSession, delivery: str, input_dir: str, table_dir: str
) -> DataFrame:
    """Merge one Parquet delivery of listings into the stored per-host statistics."""
    return prices.merge_host_deliveries(
        table_dir, spark.read.parquet(input_dir), lit(delivery)
    )


def _artist_audit(spark: SparkSession, export_path: str, output_dir: str) -> DataFrame:
    """Count the lines in each artist export file that would not load cleanly."""
    audit = artist_exports.audit_export_lines(
        artist_exports.read_export_lines(spark, export_path)
    )
    return store_result(audit, f"{output_dir}/artist_audit")


def _artist_merge(spark: SparkSession, export_path: str, store_dir: str) -> DataFrame:
    """Upsert artist exports into a stored table by id, keeping the row from the latest file."""
    store = artists.ArtistStore(spark, store_dir)
    store.merge_export(artist_exports.read_export_lines(spark, export_path))
    return store.artists().groupBy("origin").count()


def _regression(spark: SparkSession, *paths: str, **modes: bool) -> DataFrame:
    """Cross-validate and fit a least-squares model, and write a prediction for every test row."""
    return regression.run_regression(spark, *paths, **modes).predictions_with_errors()


def _toxicity(
    spark: SparkSession,
    *paths: str,
    buckets: int,
    word_vectors: bool,
    seed: int,
    labels: Sequence[str],
) -> DataFrame:
    """Train and evaluate the comment classifiers, and save them with their scores."""
    *input_paths, output_dir = paths
    featurizer = MeanWordVectors(seed=seed) if word_vectors else HashedTfIdf(buckets)
    study = toxicity.run_toxicity_study(spark, *input_paths, featurizer, labels).study
    study.model.stages.save(f"{output_dir}/model")
    store_result(study.pairs, f"{output_dir}/scores")
    return store_result(study.quality_table(), f"{output_dir}/quality")


def _compare_featurizers(
    spark: SparkSession, *paths: str, seed: int, labels: Sequence[str]
) -> DataFrame:
    """Compare TF-IDF and word vectors as features for the comment classifiers."""
    return toxicity.run_featurizer_comparison(
        spark, *paths, seed=seed, labels=labels
    ).table


def _train_flagger(
    spark: SparkSession, *paths: str, labels: Sequence[str], scored_if: str | None
) -> DataFrame:
    """Train comment classifiers, tune a decision threshold per label, and save both."""
    *input_paths, model_dir = paths
    comments = toxicity.CommentSets.from_csv(spark, *input_paths, labels=labels)
    return flagging.train_flagger(comments, scored_if or labels[0], model_dir)


def _flag(
    spark: SparkSession, comments_path: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Flag new comments with saved classifiers and thresholds."""
    flags = flagging.flag_comments(read_comment_csv(spark, comments_path), model_dir)
    return store_result(flags, f"{output_dir}/flags")


def _query(
    spark: SparkSession, *, name: str, tables_dir: str, output: str | None
) -> DataFrame:
    """Run a named query on a directory of Parquet tables."""
    result = discover_queries()[name](spark, tables_dir)
    return store_result(result, output) if output else result


def _stream(
    spark: SparkSession,
    *,
    name: str,
    job_dir: str,
    input_dirs: Sequence[str],
    models: Sequence[str],
    every: str | None,
    files_per_batch: int | None,
) -> DataFrame:
    """Run or resume a streaming job that reads Parquet files from its input directories."""
    job = STREAM_JOBS[name](spark, job_dir, *models)
    if len(input_dirs) != len(job.INPUTS):
        raise ValueError(
            f"{name} needs one input folder for each of: {', '.join(job.INPUTS)}"
        )
    streams = [
        read_stream(spark, *source, files_per_batch)
        for source in zip(input_dirs, job.INPUTS)
    ]
    job.start(*streams, every=every).awaitTermination()
    return job.result()


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")


def _add_name_argument(
    parser: argparse.ArgumentParser, choices: Mapping[str, object]
) -> None:
    """Add a ``name`` argument and describe each choice in the help epilog."""
    parser.add_argument(
        "name", choices=choices, metavar="name", help="one of the names below"
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {_get_doc_summary(item)}" for name, item in choices.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyfit")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *operands: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(action), description=_get_doc_summary(action)
        )
        subparser.set_defaults(action=action, operands=[])
        for operand in operands:
            subparser.add_argument("operands", metavar=operand, action="append")
        return subparser

    listing_commands = {
        "price-mean": prices.run_price_mean,
        "price-variance": prices.run_price_variance,
        "price-check": _price_check,
        "price-cross-check": prices.run_price_cross_check,
        "listing-ingest": _listing_ingest,
    }
    for name, action in listing_commands.items():
        add_command(name, action, "input_dir", "output_dir").add_argument(
            "--single-line",
            dest="multi_line",
            action="store_false",
            help="no field holds a line break, so large files can be split",
        )
    subparsers.choices["price-cross-check"].add_argument(
        "--fail-on-refusal", action="store_true"
    )
    add_command("host-prices", _host_prices, "delivery_name", "input_dir", "table_dir")
    add_command("artist-audit", _artist_audit, "export", "output_dir")
    for load_parser in (
        add_command("artist-load", artists.load_artists, "export", "table"),
        add_command("artist-report", artists.run_artist_report, "export", "table"),
    ):
        load_parser.add_argument(
            "--quote", action="store_true", help="quoted fields keep their commas"
        )
    add_command("artist-merge", _artist_merge, "export", "store_dir")

    regression_parser = add_command(
        "regression", _regression, "train", "test", "output"
    )
    regression_parser.add_argument(
        "--by-line", action="store_true", help="the files have no row id column"
    )
    regression_parser.add_argument(
        "--replace", action="store_true", help="keep runs, of which the last counts"
    )

    comment_files = ("train", "test", "test_labels")
    toxicity_parser = add_command("toxicity", _toxicity, *comment_files, "output_dir")
    featurizer_group = toxicity_parser.add_mutually_exclusive_group()
    featurizer_group.add_argument(
        "--buckets", type=int, default=1000, help="TF-IDF hash buckets"
    )
    featurizer_group.add_argument(
        "--word-vectors", action="store_true", help="average word vectors"
    )
    comparison_parser = add_command(
        "compare-featurizers", _compare_featurizers, *comment_files
    )
    for subparser in (toxicity_parser, comparison_parser):
        subparser.add_argument(
            "--seed", type=int, default=0, help="seed of the word vectors"
        )
    flagger_parser = add_command(
        "train-flagger", _train_flagger, *comment_files, "model_dir"
    )
    flagger_parser.add_argument(
        "--scored-if", help="column that is 0 or 1 in scored rows"
    )
    for subparser in (toxicity_parser, comparison_parser, flagger_parser):
        subparser.add_argument(
            "--labels", nargs="+", default=LABELS, help="label columns"
        )
    add_command("flag", _flag, "comments", "model_dir", "output_dir")

    query_parser = add_command("query", _query)
    _add_name_argument(query_parser, discover_queries())
    query_parser.add_argument("tables_dir")
    query_parser.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )

    stream_parser = add_command("stream", _stream)
    _add_name_argument(stream_parser, STREAM_JOBS)
    stream_parser.add_argument("job_dir", help="holds the checkpoint and the results")
    stream_parser.add_argument("input_dirs", nargs="+")
    stream_parser.add_argument(
        "--models", nargs="+", default=[], help="saved models, for scoring jobs"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and print the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    action = options.pop("action")
    operands = options.pop("operands")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyfit").setLevel(logging.INFO)
    action(spark or build_session(), *operands, **options).show(
        _MAX_DISPLAY_ROWS, truncate=60
    )
