"""End-to-end tests of the batch jobs, from input files to stored results, mostly via the CLI."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tallyfit.cli import main
from tallyfit.jobs import artists, prices, regression
from tallyfit.plans import comments
from tallyfit.sources import numeric_csv
from tallyfit.sources.tables import LABELS, SCHEMAS, read_table, create_small_dataframe
from tests import brute_force
from tests.awkward_rows import ARTIST_FIELDS, LISTING_FIELDS, START, csv_record
from tests.support import assert_rows_equal, read_rows, write_files, write_rows


@pytest.fixture
def run(spark):
    return lambda *arguments: main([str(argument) for argument in arguments], spark)


def _build_listing_csv(*raw_prices):
    records = [
        csv_record(
            [
                1,
                "two\nlines",
                2,
                "Al",
                "North",
                "Quay",
                1.5,
                "?",
                "flat",
                price,
                3,
                4,
                "",
            ]
        )
        for price in raw_prices
    ]
    return "\n".join([LISTING_FIELDS, *records])


@pytest.fixture
def exports(tmp_path):
    return write_files(
        tmp_path / "in",
        a=_build_listing_csv(1, 2, 3),
        b=_build_listing_csv(10, "$5", 20),
    )


def test_price_statistics_are_written_and_never_overwritten(
    spark, run, exports, tmp_path
):
    for command in ("price-mean", "price-variance", "price-check"):
        run(command, exports, tmp_path)
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/price_mean"), [(5, 3, 7.2)])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/price_variance"), [(5, 7.2, 50.96, 63.7)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/price_check").drop("file_id"),
        [("ok", None, 3, 2.0, 1.0), ("bad_value", 2, None, None, None)],
    )
    with pytest.raises(AnalysisException, match="already exists"):
        run("price-mean", exports, tmp_path)


def test_cross_check_detects_shifted_price_column(spark, run, tmp_path):
    files = {
        "a": _build_listing_csv(1, 2, 3),
        "b": "\nprice,title\n10,x\n20,y",
        "d": "rate\n4",
    }
    input_dir = write_files(tmp_path / "in", c=_build_listing_csv(5, "n/a"), **files)
    run("price-cross-check", input_dir, tmp_path)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/price_cross_check"),
        [("by_name", 2, 2, 5, 7.2, 63.7), ("by_position", 2, 2, 3, 2.0, 1.0)],
    )
    rejected = spark.read.parquet(f"{tmp_path}/refused_files").collect()
    assert {x.file_id[-1]: x.status for x in rejected} == {
        "c": "bad_value",
        "d": "no_price_column",
    }
    cli_flags = "--single-line", "--fail-on-refusal"
    with pytest.raises(prices.RefusedFilesError, match="refused 1 of 1"):
        run("price-cross-check", f"{input_dir}/d", tmp_path / "strict", *cli_flags)


def test_listing_ingest_is_idempotent(spark, run, exports, tmp_path):
    for _ in range(2):
        run("listing-ingest", exports, tmp_path / "out")
    accepted_df, quarantine_df = prices.read_ingested_listings(spark, f"{tmp_path}/out")
    fields = ("ok", 1, "two\nlines", 2, "Al", "North", "Quay", 1.5, None, "flat")
    expected = [(*fields, float(price), 3, 4, None) for price in (1, 2, 3, 10, 20)]
    assert_rows_equal(accepted_df.drop("record_id", "file_id"), expected)
    rejected_record = _build_listing_csv("$5").removeprefix(f"{LISTING_FIELDS}\n")
    assert_rows_equal(
        quarantine_df.select("status", "record"), [("bad_price", rejected_record)]
    )


def test_host_prices_ignores_replayed_batches(spark, run, tmp_path):
    batches = {"march": [(1, "1"), (1, "3"), (2, "x")], "april": [(1, "8"), (2, "5")]}
    for batch_id, host_prices in batches.items():
        rows = [{"host_id": host_id, "price": price} for host_id, price in host_prices]
        write_rows(tmp_path / batch_id, "listings", rows)
    for batch_id in ("march", "march", "april", "march"):
        run("host-prices", batch_id, tmp_path / batch_id, tmp_path / "hosts")
    hosts_df = prices.host_summaries(spark, f"{tmp_path}/hosts").read()
    assert_rows_equal(
        hosts_df.select("host_id", "n_deliveries", "n", "mean", "m2"),
        [(1, 2, 3, 4.0, 26.0), (2, 1, 1, 5.0, 0.0)],
    )


def test_artist_report_overwrites_table(spark, run, tmp_path):
    lines = [
        "1,,A,,UK,,rock; pop,100,500,",
        "2,,B,,UK,,rock;rock;,2147483647,900,",
        "3,,A,,US,, rock ,50,900,",
        "4,,C,,,,,70,,",
        "5,,E,,US,,Rock,,20,",
    ]
    old_dir = write_files(
        tmp_path / "old", export=f"{ARTIST_FIELDS}\n9,,Old,,FR,,jazz,1,9999,"
    )
    new_dir = write_files(tmp_path / "new", export="\n".join([ARTIST_FIELDS, *lines]))
    run("artist-load", old_dir, "charted")
    assert spark.table("charted").count() == 1
    top_artists = [(1, "B", 2147483647), (2, "A", 100), (3, "A", 50), (4, "E", None)]
    assert_rows_equal(
        artists.run_artist_report(spark, new_dir, "charted"),
        [
            ("top_artist", 1, "A", 900),
            ("top_tag", 1, "rock", 4),
            *(("top_artists_of_top_tags", *row) for row in top_artists),
            ("top_countries", 1, "UK", 2147483747),
            ("top_countries", 2, "US", 50),
        ],
    )


def test_table_dropped_from_catalog_can_be_reloaded(spark, tmp_path):
    export_dir = write_files(tmp_path, export=f"{ARTIST_FIELDS}\n1,,A,,,,,,,")
    artists.load_artists(spark, export_dir, "forgotten")
    spark.sql("DROP TABLE forgotten")
    artists.declare_artist_table(spark, "forgotten")
    assert spark.table("forgotten").count() == 1
    assert artists.load_artists(spark, export_dir, "forgotten").count() == 1


def test_non_artist_table_is_not_overwritten(spark, tmp_path):
    spark.range(3).write.saveAsTable("unrelated")
    with pytest.raises(ValueError, match="not an artist table"):
        artists.load_artists(
            spark, write_files(tmp_path, export=ARTIST_FIELDS), "unrelated"
        )
    assert spark.table("unrelated").count() == 3


def test_artist_files_are_audited_and_merged(spark, run, tmp_path):
    lines = [ARTIST_FIELDS, "1,,First,,,,,x,,", "1,,Second,,,,,2,,", "short", ""]
    export_dir = write_files(tmp_path / "in", export="\n".join(lines) + "\n")
    run("artist-audit", export_dir, tmp_path)
    run("artist-merge", export_dir, tmp_path / "store")
    audit_df = spark.read.parquet(f"{tmp_path}/artist_audit").drop("file_id")
    assert_rows_equal(audit_df, [(4, 1, 0, 1, 0, 0, 1, 1)])
    merged_df = artists.ArtistStore(spark, f"{tmp_path}/store").artists()
    assert_rows_equal(
        merged_df.select("artist_lastfm", "origin"), [("Second", "inserted")]
    )


def test_late_or_replayed_export_does_not_overwrite_newer_data(spark, tmp_path):
    newer = [(1, 1, START, "a,,New,,,,,,,"), (2, 1, START, "broken")]
    day_before = START - timedelta(1)
    older = [(9, 2, day_before, "a,,Old,,UK,,,,,"), (8, 2, day_before, "c,,,,,,,,,")]
    seed_rows = [(key, None, "Seed", None, "US", *[None] * 5) for key in "abb"]
    store = artists.ArtistStore(spark, str(tmp_path))
    store.seed(create_small_dataframe(spark, seed_rows, SCHEMAS["artists"]))
    for lines in (newer, older, newer):
        store = artists.ArtistStore(spark, str(tmp_path))
        store.merge_export(create_small_dataframe(spark, lines, SCHEMAS["artist_csv"]))
    assert_rows_equal(
        store.artists().select("mbid", "artist_lastfm", "country_lastfm", "origin"),
        [
            ("a", "New", None, "updated"),
            ("b", "Seed", "US", "kept"),
            ("c", None, None, "inserted"),
        ],
    )
    assert_rows_equal(
        store.quarantine().select("line", "reason"), [("broken", "field_count")]
    )


def test_single_artist_upsert_writes_one_row_without_rewriting_files(
    spark, tables, tmp_path
):
    artists.ArtistStore(spark, str(tmp_path)).seed(read_table(spark, tables, "artists"))
    seed_files = set(tmp_path.glob("artists/rows-*/*.parquet"))
    for i in range(5):
        line = (i, 1, START, f"a,,{i},,,,,,,")
        store = artists.ArtistStore(spark, str(tmp_path))
        store.merge_export(create_small_dataframe(spark, [line], SCHEMAS["artist_csv"]))
    files = set(tmp_path.glob("artists/rows-*/*.parquet"))
    assert (
        seed_files < files
        and spark.read.parquet(*map(str, files - seed_files)).count() == 5
    )
    assert_rows_equal(
        store.artists().filter("mbid = 'a'").select("artist_lastfm"), [("4",)]
    )


@pytest.mark.parametrize("by_line", [False, True])
def test_regression_writes_predictions_in_order(spark, tmp_path, by_line):
    def write_csv_parts(name, rows):
        lines = [
            csv_record(row if by_line else [i, *row]) for i, row in enumerate(rows)
        ]
        header = lines[0]
        body = lines if by_line else lines[::-1]
        halves = {"a": body[: len(body) // 2], "b": body[len(body) // 2 :]}
        files = {key: "\n".join([header, *half]) for key, half in halves.items()}
        return write_files(tmp_path / name, **files)

    rng = np.random.default_rng(0)
    train = rng.random((43, 3))
    test = rng.random((30, 2))
    report = regression.run_regression(
        spark,
        write_csv_parts("train", [*train.tolist(), [1.0, None, 1.0]]),
        write_csv_parts("test", [*test.tolist(), ["NaN", 1.0]]),
        f"{tmp_path}/out",
        by_line=by_line,
    )
    x, y = train[:, :2], train[:, 2]
    weights = brute_force.least_squares(x, y)
    assert (report.validation.fit.tally, report.test_tally) == ((43, 1), (30, 1))
    assert report.validation.train_mae == pytest.approx(np.abs(x @ weights - y).mean())
    assert [f.mae for f in report.validation.folds] == pytest.approx(
        brute_force.fold_errors(x, y)
    )
    output_lines = "".join(
        part.read_text() for part in sorted(tmp_path.glob("out/part-*"))
    ).splitlines()
    assert output_lines.pop() == ("" if by_line else "30,")
    expected = (
        test @ weights if by_line else np.column_stack([np.arange(30), test @ weights])
    )
    np.testing.assert_allclose(np.loadtxt(output_lines, delimiter=","), expected)


def test_by_line_rerun_replaces_predictions_and_default_rerun_fails_fast(
    spark, tmp_path
):
    train_dir = write_files(
        tmp_path / "train", a="\n".join(f"{n}.5,{2 * n + 1}" for n in range(9))
    )
    long_input = write_files(tmp_path / "longer", a="0\n1\n\n3\n", b="0\n4")
    short_input = write_files(tmp_path / "shorter", a="0\n5")
    output = f"{tmp_path}/out"
    report = regression.run_regression_by_line(spark, train_dir, long_input, output)
    assert_rows_equal(report.predictions, [(1, 2.0), (2, None), (3, 6.0), (4, 8.0)])
    regression.run_regression_by_line(spark, train_dir, short_input, output)
    write_files(tmp_path / "out" / "run-000003", unfinished="7")
    assert_rows_equal(
        numeric_csv.read_predictions(spark, output, by_line=True), [(1, 10.0)]
    )
    with pytest.raises(FileExistsError, match="already exists"):
        regression.run_regression(spark, "never read", "never read", output)


def test_missing_ids_error_suggests_by_line_flag(run, tmp_path):
    train_dir = write_files(tmp_path / "train", a="0,1,2\n1.5,2,3")
    with pytest.raises(ValueError, match="--by-line"):
        run(
            "regression",
            train_dir,
            write_files(tmp_path / "test", a="0,1"),
            tmp_path / "out",
        )


def test_regression_rejects_mismatched_feature_counts(run, tmp_path):
    input_dir = write_files(tmp_path, rows="0,1,2\n")
    with pytest.raises(ValueError, match="and then the label"):
        run("regression", input_dir, input_dir, tmp_path / "out")


@pytest.fixture
def comment_paths(awkward_tables, tmp_path):
    paths = []
    for table in ("comments_train", "comments_test", "comments_test_labels"):
        rows = read_rows(awkward_tables, table)
        quoted = [
            ['"' + str(v or "").replace('"', '""') + '"' for v in r.values()]
            for r in rows
        ]
        lines = [",".join(fields) for fields in [rows[0], *quoted]]
        paths.append(write_files(tmp_path / table, rows="\n".join(lines)))
    return paths


def test_toxicity_job_writes_model_scores_and_metrics(
    spark, run, comment_paths, awkward_tables, tmp_path
):
    run("toxicity", *comment_paths, tmp_path, "--buckets", 100)
    expected = brute_force.exact_quality(awkward_tables, 100)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quality"), expected, tolerance=0.005
    )
    scores_df = spark.read.parquet(f"{tmp_path}/scores")
    assert scores_df.count() == len(brute_force.labelled_pairs(awkward_tables))
    assert {"threat", "threat_score", "threat_probability", "threat_prediction"} < {
        *scores_df.columns
    }
    assert (tmp_path / "model" / "stages").is_dir()


def test_toxicity_job_accepts_custom_labels(
    spark, run, comment_paths, awkward_tables, tmp_path
):
    run(
        "toxicity",
        *comment_paths,
        tmp_path,
        "--buckets",
        100,
        "--labels",
        "toxic",
        "obscene",
    )
    toxic, _, obscene, *_ = brute_force.exact_quality(awkward_tables, 100)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quality"), [toxic, obscene], tolerance=0.005
    )


def test_thresholds_maximise_f1(spark, any_tables):
    reference = brute_force.exact_probabilities(any_tables)
    rows = brute_force.labelled_pairs(any_tables)
    actual = comments.comment_threshold_job(spark, any_tables).collect()
    assert [row.label for row in actual] == list(LABELS)
    for label, n_test, n_positive, threshold, tp, fp, f1 in actual:
        probability_by_id, train_labels = reference[label]
        labelled_rows = [row for row in rows if row[label] in ("0", "1")]
        pairs = [
            (probability_by_id.get(row["id"]), row[label] == "1")
            for row in labelled_rows
        ]
        assert (n_test, n_positive) == (len(pairs), sum(y for _, y in pairs))
        if len(set(train_labels)) < 2 or n_positive in (0, n_test):
            assert threshold is tp is fp is f1 is None
            continue
        p, y = np.array(pairs).T
        best_f1 = max(
            2 * y[p >= cutoff].sum() / ((p >= cutoff).sum() + y.sum()) for cutoff in p
        )
        assert f1 == 2 * tp / (tp + fp + n_positive) == pytest.approx(best_f1, abs=0.01)
        assert (p >= threshold + 1e-3).sum() <= tp + fp <= (p >= threshold - 1e-3).sum()


def test_saved_model_flags_comments_with_special_characters_in_label_names(
    spark, run, tmp_path
):
    labels = ["off topic", "a.b"]
    lines = [f"{i},{('cats purr', 'dogs bark')[i % 2]},{i % 2},0" for i in range(20)]
    train_dir = write_files(
        tmp_path / "train", a="\n".join(["id,comment_text,off topic,a.b", *lines])
    )
    test_dir = write_files(
        tmp_path / "test", a="id,comment_text\nc,cats\nd,dogs\nu,cats"
    )
    labels_dir = write_files(
        tmp_path / "judged", a="id,off topic,a.b,seen\nc,0,0,1\nd,1,1,0\nu,1,1,-1"
    )
    model_dir = tmp_path / "model"
    run(
        "train-flagger",
        train_dir,
        test_dir,
        labels_dir,
        model_dir,
        "--scored-if",
        "seen",
        "--labels",
        *labels,
    )
    run("flag", test_dir, model_dir, tmp_path)
    flags_df = spark.read.parquet(f"{tmp_path}/flags")
    assert flags_df.count() == 6
    assert_rows_equal(
        flags_df.filter("flagged").select("id", "label"), [("d", "off topic")]
    )


def test_query_command_writes_and_prints_results(spark, run, tables, tmp_path, capsys):
    run("query", "top_countries", tables, "--output", tmp_path / "chart")
    assert spark.read.parquet(f"{tmp_path}/chart").count() == 20
    assert "country_lastfm" in capsys.readouterr().out
