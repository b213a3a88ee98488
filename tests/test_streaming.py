"""Tests for streaming jobs across micro-batches, restarts and mid-batch failures."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tallyfit.cli import main
from tallyfit.plans import comments, estimators
from tallyfit.sources.tables import read_table
from tallyfit.sources.versioned import VersionedTable
from tallyfit.streaming.artists import CountryListeners, TopTags
from tallyfit.streaming.base import read_archive_window, read_stream
from tallyfit.streaming.comments import IdfRefresh, LabelJoin
from tallyfit.streaming.models import LeastSquaresRefresh, VectorScoring
from tallyfit.streaming.prices import DailyPrices, PriceMoments
from tests.awkward_rows import START
from tests.support import assert_rows_equal, read_rows, write_rows


class StreamingJobHarness:
    """Feeds rows to a streaming job, recreating it from its on-disk state for every run."""

    def __init__(self, spark, folder, kind, *settings):
        self._spark = spark
        self._folder = folder
        self._kind = kind
        self._settings = settings
        self._n_deliveries = 0

    def deliver(self, *inputs):
        for table, rows in zip(self._kind.INPUTS, inputs):
            write_rows(
                self._folder / table / f"{self._n_deliveries}.parquet", table, rows
            )
        self._n_deliveries += 1
        job = self._kind(self._spark, f"{self._folder}/job", *self._settings)
        job.catch_up(
            *[read_stream(self._spark, f"{self._folder}/{t}", t) for t in job.INPUTS]
        )
        return job

    def deliver_with_stop(self, table_name, *inputs):
        """Inject a failure after a table commits but before Spark commits the batch, then resume."""
        original_write = VersionedTable._write

        def write_then_fail(table, *args, **kwargs):
            original_write(table, *args, **kwargs)
            if table.folder.endswith(table_name):
                raise OSError("stopped on purpose")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(VersionedTable, "_write", write_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                self.deliver(*inputs)
        return self.deliver()


def _make_observation(price, observed=0, received=0, **extra_fields):
    hour_offsets = {"observed_at": observed, "received_at": received}
    timestamps = {
        name: START + timedelta(hours=hours) for name, hours in hour_offsets.items()
    }
    return {"listing_id": 1, "price": price, **timestamps, **extra_fields}


def test_price_moments(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, PriceMoments)
    first_batch = [_make_observation(price) for price in ("1", "2", "3", "n/a")]
    assert_rows_equal(
        harness.deliver(first_batch).result(), [(None, None, 3, 2.0, 1.0)]
    )
    job = harness.deliver_with_stop(
        "result", [_make_observation("10"), _make_observation("x", district="Void")]
    )
    assert_rows_equal(job.result().select("n_prices"), [(4,)])
    assert_rows_equal(
        harness.deliver([_make_observation("20")]).result(),
        [(None, None, 5, 7.2, 63.7)],
    )


@pytest.mark.parametrize("stopped_after", ["days", "late", "seen"])
def test_daily_prices_deduplicates_and_quarantines_late_rows(
    spark, tmp_path, stopped_after
):
    harness = StreamingJobHarness(spark, tmp_path, DailyPrices)
    at_cutoff = _make_observation("4", received=48)
    late = _make_observation("9", received=48.01)
    harness.deliver(
        [
            _make_observation("2"),
            _make_observation("2"),
            _make_observation("2.0"),
            at_cutoff,
        ]
    )
    harness.deliver_with_stop(stopped_after, [at_cutoff, late])
    next_day_late = _make_observation("1", observed=24, received=900)
    job = harness.deliver(
        [
            late,
            next_day_late,
            _make_observation("7", 1000, 1000),
            _make_observation("?", 950, 1000),
        ]
    )
    assert_rows_equal(
        job.result().drop("district"),
        [
            (START.date(), 1, 3, 8 / 3, 4 / 3),
            (START.date() + timedelta(1), 1, 0, None, None),
            (START.date() + timedelta(41), 0, 1, 7.0, None),
        ],
    )
    assert_rows_equal(job.late_rows().select("price"), [("9",), ("1",)])


def test_daily_prices_retains_out_of_order_rows(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, DailyPrices)
    early = _make_observation("2", minimum_nights=1)
    harness.deliver([early, _make_observation("7", 1000, 1000)])
    job = harness.deliver(
        [early, _make_observation("2", review_count=1), _make_observation("5", 1, 1)]
    )
    assert_rows_equal(
        job.result().select("n_prices", "mean_price"), [(3, 3.0), (1, 7.0)]
    )


def test_job_fails_when_results_are_ahead_of_checkpoint(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, PriceMoments)
    VersionedTable(spark, f"{tmp_path}/job/result").replace(spark.range(1), progress=5)
    with pytest.raises(StreamingQueryException, match="ahead of the checkpoint"):
        harness.deliver([_make_observation("1")])


def test_top_tags_ranks_by_cumulative_count_across_batches(spark, tmp_path):
    def make_artists(prefix):
        return [
            {
                "tags_lastfm": ";".join(
                    [f"{prefix}{n}" for n in range(10)] * 3 + ["steady"] * 2
                )
            }
        ]

    harness = StreamingJobHarness(spark, tmp_path, TopTags)
    assert "steady" not in [
        row.tag for row in harness.deliver(make_artists("b")).result().collect()
    ]
    harness.deliver_with_stop("result", make_artists("a"))
    expected = [(1, "steady", 6), *((n + 2, f"a{n}", 3) for n in range(9))]
    assert_rows_equal(harness.deliver(make_artists("c")).result(), expected)


def test_artist_upsert_applies_newer_records_and_ignores_stale_ones(spark, tmp_path):
    def make_line(line_id, day, artist, country, listeners):
        return (
            line_id,
            day,
            START + timedelta(day),
            f"{artist},,,,{country},,,{listeners},,",
        )

    harness = StreamingJobHarness(spark, tmp_path, CountryListeners)
    first_batch = [
        make_line(1, 1, "a", "UK", 5),
        make_line(2, 1, "b", "US", 7),
        make_line(3, 1, "c", "US", "x"),
    ]
    assert_rows_equal(
        harness.deliver(first_batch).result(), [("UK", 1, 5), ("US", 2, 7)]
    )
    harness.deliver_with_stop(
        "result", [make_line(4, 2, "a", "FR", 6), make_line(5, 2, "b", "", 9)]
    )
    job = harness.deliver([make_line(6, 0, "a", "UK", 99)])
    assert_rows_equal(job.result(), [("FR", 1, 6), ("US", 1, None)])


def test_single_update_emits_two_change_rows_regardless_of_state_size(spark, tmp_path):
    change_counts = []

    class CountryListenersSpy(CountryListeners):
        def _totals(self, changes):
            rows = changes.collect()
            change_counts.append(len(rows))
            return super()._totals(self.spark.createDataFrame(rows, changes.schema))

    harness = StreamingJobHarness(spark, tmp_path, CountryListenersSpy)
    settings = spark.conf.getAll
    harness.deliver([(2**62 + i, 1, START, f"{i},,,,UK,,,1,,") for i in range(300)])
    job = harness.deliver([(2**62 + 8, 2, START, "7,,,,FR,,,5,,")])
    assert change_counts == [300, 2] and spark.conf.getAll == settings
    assert_rows_equal(job.result(), [("UK", 299, 299), ("FR", 1, 5)])


def test_artists_in_same_state_bucket_are_upserted_independently(spark, tmp_path):
    class FourBucketCountryListeners(CountryListeners):
        N_BUCKETS = 4

    rng = random.Random(0)
    harness = StreamingJobHarness(spark, tmp_path, FourBucketCountryListeners)
    latest = {}
    line_ids = iter(rng.sample(range(2**62, 2**62 + 900), 900))
    for _ in range(3):
        lines = []
        for artist in rng.choices(range(200), k=300):
            timestamp = START + timedelta(rng.randrange(3))
            line_id = next(line_ids)
            country, listeners = rng.choice(["UK", "US", ""]), rng.choice(
                ["", -3, 2**31 - 1]
            )
            lines.append(
                (line_id, 1, timestamp, f"{artist},,,,{country},,,{listeners},,")
            )
            latest[artist] = max(
                latest.get(artist, ()), (timestamp, line_id, country, listeners or 0)
            )
        listener_counts = {
            x: [line[3] for line in latest.values() if line[2] == x]
            for x in ("UK", "US")
        }
        expected = [
            (country, len(counts), sum(counts))
            for country, counts in listener_counts.items()
        ]
        assert_rows_equal(harness.deliver(lines).result(), expected)
    assert (
        spark.read.format("statestore").load(f"{tmp_path}/job/checkpoint").count() == 4
    )


def test_archive_read_prunes_partitions_outside_window(spark, tmp_path):
    archive = VersionedTable(spark, str(tmp_path), partition_by=["day"])
    days_df = spark.range(30).selectExpr("id", "int(id) AS day")
    archive.append(days_df)
    for file in tmp_path.glob("rows-*/day=1?/*.parquet"):
        file.write_text("damaged on purpose, so that opening it fails")
    window_df = read_archive_window(
        archive, days_df.filter("day IN (0, 25)"), reach_days=1
    )
    assert_rows_equal(window_df.select("id"), zip([0, 1, 24, 25, 26]))


@pytest.mark.parametrize("stopped_after", ["result", "archive"])
def test_label_join_emits_matches_exactly_once_in_any_arrival_order(
    spark, tmp_path, stopped_after
):
    def make_comment(key, day=0):
        return (key, f"text of {key}", START + timedelta(day))

    def make_label(key, hours, toxic="1"):
        return {
            "id": key,
            "toxic": toxic,
            "labelled_at": START + timedelta(hours=hours),
        }

    harness = StreamingJobHarness(spark, tmp_path, LabelJoin)
    harness.deliver(
        [make_comment("a"), make_comment("far", 400)],
        [make_label("a", -1), make_label("b", 168)],
    )
    excluded_labels = [
        make_label("a", -1.01),
        make_label("a", 168.01),
        make_label("a", 1, "-1"),
    ]
    harness.deliver_with_stop(
        stopped_after, [make_comment("c")], [make_label("c", 2)] * 2 + excluded_labels
    )
    job = harness.deliver([make_comment("b")], [make_label("a", 168, " 0 ")])
    assert_rows_equal(
        job.result().select("id", "comment_text", "toxic"),
        [
            (key, f"text of {key}", toxic)
            for key, toxic in zip("aabcc", (1, 0, 1, 1, 1))
        ],
    )


def test_streaming_idf_matches_batch_weights(spark, tmp_path, awkward_tables):
    rows = read_rows(awkward_tables, "comments_train")
    harness = StreamingJobHarness(spark, tmp_path, IdfRefresh)
    assert harness.deliver(rows[:50]).result().first().n_comments == 50
    expected = [
        (*row, len(rows))
        for row in comments.idf_weights(spark, awkward_tables).collect()
    ]
    assert_rows_equal(harness.deliver_with_stop("result", rows[50:]).result(), expected)


def test_least_squares_weights_are_null_while_underdetermined(spark, tmp_path):
    def make_specimen(cement, slag):
        return {
            "cement": cement,
            "slag": slag,
            "strength": 2.0 * cement - 3 * (slag or 0),
        }

    harness = StreamingJobHarness(
        spark, tmp_path, LeastSquaresRefresh, ["cement", "slag"]
    )
    job = harness.deliver(
        [make_specimen(1, 2), make_specimen(2, 4), make_specimen(1, None)]
    )
    assert_rows_equal(job.result(), [("cement", None, 2, 1), ("slag", None, 2, 1)])
    job = harness.deliver_with_stop("result", [make_specimen(5, 1)])
    assert_rows_equal(job.result(), [("cement", 2.0, 3, 1), ("slag", -3.0, 3, 1)])


def test_cli_scores_vectors_exactly_once(spark, tmp_path):
    model_paths = [f"{tmp_path}/linear", f"{tmp_path}/logistic"]
    estimators.known_linear_model().save(model_paths[0])
    estimators.known_logistic_model().save(model_paths[1])
    for row_id, features in enumerate([[0.0, 0.0, 0.0], [1.0], None]):
        write_rows(
            tmp_path / "in" / f"{row_id}.parquet",
            "feature_rows",
            [(row_id, "", features)],
        )
        folders = [f"{tmp_path}/job", f"{tmp_path}/in"]
        main(["stream", "vector-scoring", *folders, "--models", *model_paths], spark)
    scores = VectorScoring(spark, f"{tmp_path}/job", *model_paths).result()
    assert_rows_equal(
        scores, [(0, 1.0, 0.7310585786300049), (1, None, None), (2, None, None)]
    )
