"""Tests for readers and stored tables. All input files, including malformed ones, are synthetic."""

import random
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from tallyfit.session import build_session
from tallyfit.sources import artist_exports, listing_exports, numeric_csv, storage
from tallyfit.sources.text_lines import read_lines
from tallyfit.sources.versioned import PARTS_PER_MERGE, VersionedTable
from tests.support import assert_rows_equal, configured, physical_plan, write_files


@pytest.fixture
def tiny_splits(spark):
    settings = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with configured(spark, settings):
        yield


def _random_texts(count):
    # Generate synthetic text dense with characters that commonly break CSV parsers.
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\t",
        "\\",
        "#",
        "a",
        "é",
        "\U0001f600",
    ]
    rng = random.Random(count)
    return ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(count)]


def test_line_order_is_preserved_across_splits(spark, tmp_path, tiny_splits):
    files = {
        "a": [""] * 1500 + [str(n) for n in range(400)],
        "b": ["x", " "],
        "c": ["y"],
    }
    folder = write_files(
        tmp_path, **{name: "\n".join(lines) for name, lines in files.items()}
    )
    rows = read_lines(spark, folder).orderBy("position").collect()
    for name, lines in files.items():
        file_rows = [row for row in rows if row.file.endswith(name)]
        assert [row.line for row in file_rows] == lines
        assert file_rows[0].position == 0 and len(
            {row.position for row in file_rows}
        ) == len(lines)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_prices_are_read_by_column_index(spark, tmp_path, ending):
    records = [
        "id,price",
        '"a,\n""b""",5',
        'c," 6 ",x',
        "",
        " ",
        "short",
        'd,"1,250"',
        "e\\,7",
    ]
    folder = write_files(tmp_path, export=ending.join(records))
    prices = listing_exports.read_prices(spark, folder, index=1)
    assert_rows_equal(prices, [(5.0,), (6.0,), (7.0,), *[(None,)] * 4])


def test_artist_files_are_split_at_every_comma(spark, tmp_path):
    folder = write_files(
        tmp_path,
        headed='mbid,name\na,"B, C",n,x,UK,,t,1,2,true\n\n \nb,\\N,n,,,,,+3,2147483648,TRUE,extra',
        blank_header="\nc,,,,,,, 4,5,yes\n",
    )
    assert_rows_equal(
        artist_exports.read_artists(spark, folder),
        [
            ("a", '"B', ' C"', "n", "x", "UK", None, None, 1, None),
            (" ", *[None] * 9),
            ("b", None, "n", None, None, None, None, 3, None, True),
            ("c", *[None] * 7, 5, None),
        ],
    )


def test_quoted_comma_shifts_fields_unless_quote_parsing_is_enabled(spark, tmp_path):
    malformed = ['c,"never closed,x', 'd,"closed"early,x', 'e,"""']
    lines = ["mbid", 'a,"B, ""C""",12" mix', *malformed, '"b","","\\N",x\\', ","]
    folder = write_files(tmp_path, export="\n".join(lines))
    naive_df, quote_aware_df = (
        artist_exports.read_artists(spark, folder, x) for x in (False, True)
    )
    assert tuple(naive_df.filter("mbid = 'a'").first())[:4] == (
        "a",
        '"B',
        ' ""C"""',
        '12" mix',
    )
    assert_rows_equal(
        quote_aware_df.select(quote_aware_df.columns[:4]),
        [("a", 'B, "C"', '12" mix', None), ("b", None, None, "x\\"), (None,) * 4],
    )
    assert_rows_equal(
        artist_exports.find_malformed_lines(spark, folder).select("line"),
        zip(malformed),
    )
    assert "Arrow" not in physical_plan(naive_df) + physical_plan(quote_aware_df)


def test_numeric_csv_skips_only_first_line_of_each_file(spark, tmp_path):
    body = f"0,1,2\n0,1,2\n{2**63 - 1},0.1,1e-300\n2,NaN,1\n3,,1\n4,1\n5,1,2,3\n6,x,1\n7,Inf,1\n"
    folder = write_files(tmp_path, one=body, two="0,1,2\n")
    invalid_rows = [(row_id, False, None, None) for row_id in range(2, 8)]
    assert_rows_equal(
        numeric_csv.read_numeric_csv(spark, folder, ["a", "b"]),
        [(0, True, 1.0, 2.0), (2**63 - 1, True, 0.1, 1e-300), *invalid_rows],
        tolerance=0,
    )


def test_strict_numeric_csv_raises_despite_column_pruning(spark, tmp_path):
    valid_folder = write_files(tmp_path / "good", rows="0,1\n1,5\n")
    invalid_folder = write_files(tmp_path / "bad", rows="0,1\n1,5\n42,NaN\n")
    assert (
        numeric_csv.read_numeric_csv(spark, valid_folder, ["a"], strict=True).count()
        == 1
    )
    with pytest.raises(PySparkException, match="row 42"):
        numeric_csv.read_numeric_csv(spark, invalid_folder, ["a"], strict=True).count()


def test_versioned_table_can_be_overwritten_from_itself(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert not table.exists() and table.progress() is None
    table.append(spark.range(2))
    table.append(spark.range(5, 6))
    table.replace(table.read().selectExpr("id * 10 AS id"), progress={"step": 3})
    reopened = VersionedTable(spark, str(tmp_path))
    assert reopened.progress() == {"step": 3}
    assert_rows_equal(reopened.read(), [(0,), (10,), (50,)])


def test_appends_preserve_existing_files_until_compaction(spark, tmp_path):
    def open_table():
        return VersionedTable(
            spark, str(tmp_path), ["odd"], fold=lambda df: df.distinct()
        )

    files = set()
    for size in range(PARTS_PER_MERGE):
        open_table().append(spark.range(size).selectExpr("id % 2 AS odd", "id"))
        previous_files, files = files, set(open_table().read().inputFiles())
        assert (previous_files <= files) == (size < PARTS_PER_MERGE - 1)
    assert len({Path(file).parent.parent for file in files}) == 1
    assert len(open_table().unused_parts()) == PARTS_PER_MERGE - 1
    assert_rows_equal(
        open_table().read(), [(i % 2, i) for i in range(PARTS_PER_MERGE - 1)]
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(2), progress=1)
    with pytest.raises(Exception, match="stop here"):
        table.replace(
            spark.range(9).filter("raise_error('stop here') IS NULL"), progress=2
        )
    assert table.progress() == 1
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_table_instance_removes_only_its_own_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(spark.range(1))
    (other_writer_version,) = tmp_path.glob("rows-*")
    table = VersionedTable(spark, str(tmp_path))
    for size in range(4):
        table.replace(spark.range(size))
    assert other_writer_version.exists() and len(list(tmp_path.glob("rows-*"))) == 3


def test_scratch_folder_is_created_under_shared_root(spark):
    folder = storage.create_scratch_folder(spark, "trial")
    assert Path(folder).parent == Path(storage.get_scratch_root(spark))
    assert storage.exists(spark, folder) and folder != storage.create_scratch_folder(
        spark, "trial"
    )


def test_scratch_table_preserves_session_config_and_other_files(spark):
    # Getting an existing session records even settings that can no longer take effect.
    assert build_session(settings={"spark.driver.maxResultSize": "1g"}) is spark
    settings = spark.conf.getAll
    other_df = storage.materialize(spark.range(1))
    table = storage.ScratchTable(spark.range(2), spark.range(5, 6).repartition(2))
    assert_rows_equal(table.rows, [(0,), (1,), (5,)])
    files = table.rows.inputFiles()
    table.remove()
    assert not any(storage.exists(spark, file) for file in files)
    assert spark.conf.getAll == settings and other_df.count() == 1


def test_removing_scratch_table_partition_preserves_other_partitions(spark):
    df = spark.range(6).selectExpr("id", "int(id % 3) AS kind")
    table = storage.ScratchTable(df, section_by="kind")
    files = table.rows.inputFiles()
    for partition_value in (1, 1, 7):
        table.remove_section(partition_value)
    assert all(storage.exists(spark, file) == ("kind=1" not in file) for file in files)
    assert_rows_equal(table.rows.filter("kind != 1"), [(0, 0), (2, 2), (3, 0), (5, 2)])
    empty_table = storage.ScratchTable(df.limit(0), section_by="kind")
    assert empty_table.rows.filter("kind = 0").collect() == []


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_scratch_root(cluster_session)
