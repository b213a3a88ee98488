"""Streaming jobs that incrementally update charts from artist records and export lines."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyfit.operators import charts
from tallyfit.operators.ranking import top_k
from tallyfit.sources import artist_exports
from tallyfit.streaming.base import LARGE_STATE_SETTINGS, StreamJob

# State fields for an artist's latest line. Null listeners are stored as 0 and not counted.
_LINE_STATE_TYPES = {
    "mbid": "string",
    "at": "bigint",
    "line_id": "bigint",
    "country_lastfm": "string",
    "n_counted": "bigint",
    "listeners": "bigint",
}
_TOTALS = ("n_artists", "n_counted", "listeners")


class TopTags(StreamJob):
    """Maintains an exact ranking of the ten most frequent tags.

    Counts never decrease, so the new ranking depends only on the previous one and the tags updated
    by the batch. All other tag counts stay in the state store and are not read.
    """

    INPUTS = ("artists",)
    SETTINGS = LARGE_STATE_SETTINGS

    def _writer(self, artists: DataFrame) -> DataStreamWriter:
        return self._publish(charts.count_tags(artists), "update", self._chart)

    def _chart(self, updated_counts: DataFrame) -> DataFrame:
        candidates = updated_counts.orderBy(*charts.tag_sort_order()).limit(
            charts.N_TAGS
        )
        if self._table("result").exists():
            candidates = (
                candidates.unionByName(self.result().drop("rank"))
                .groupBy("tag")
                .agg(F.max("n_uses").alias("n_uses"))
            )
        return top_k(candidates, charts.tag_sort_order(), charts.N_TAGS)


class CountryListeners(StreamJob):
    """Maintains artist and listener totals per country from each artist's latest export line.

    The state holds the latest line per artist by ``exported_at`` and ``line_id``, so a late file
    cannot overwrite newer values. A newer line retracts the previous values from the totals and
    adds its own. State is bucketed by a hash of the artist ID, because passing a state row to
    Python costs as much as comparing hundreds of lines. A batch reads only the buckets that its
    lines hash to.
    """

    INPUTS = ("artist_csv",)
    SETTINGS = LARGE_STATE_SETTINGS

    # Must not change while a checkpoint is in use.
    N_BUCKETS = 4096

    def _writer(self, lines: DataFrame) -> DataStreamWriter:
        updates = artist_exports.accepted_updates(lines).selectExpr(
            "mbid",
            "unix_micros(exported_at) AS at",
            "line_id",
            "country_lastfm",
            "bigint(listeners_lastfm IS NOT NULL) AS n_counted",
            "bigint(coalesce(listeners_lastfm, 0)) AS listeners",
        )
        line_schema = ", ".join(
            f"{name} {dtype}" for name, dtype in _LINE_STATE_TYPES.items()
        )
        state_schema = ", ".join(
            f"{name} array<{dtype}>" for name, dtype in _LINE_STATE_TYPES.items()
        )
        output_schema = ", ".join(
            ["country_lastfm string", *(f"{name} bigint" for name in _TOTALS)]
        )
        deltas = (
            updates.mapInPandas(_deduplicate_lines, line_schema)
            .withColumn("bucket", pmod(xxhash64("mbid"), lit(self.N_BUCKETS)))
            .groupBy("bucket")
            .applyInPandasWithState(
                _compute_deltas,
                output_schema,
                state_schema,
                "update",
                GroupStateTimeout.NoTimeout,
            )
        )
        return self._publish(deltas, "update", self._totals)

    def _totals(self, deltas: DataFrame) -> DataFrame:
        if self._table("result").exists():
            deltas = deltas.unionByName(self._table("result").read())
        sums = [F.sum(name).alias(name) for name in _TOTALS]
        totals = (
            charts.filter_known_country(deltas).groupBy("country_lastfm").agg(*sums)
        )
        return totals.where(col("n_artists") > 0)

    def result(self) -> DataFrame:
        listeners = when(col("n_counted") > 0, col("listeners")).alias("listeners")
        return super().result().select("country_lastfm", "n_artists", listeners)


def _deduplicate_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep each artist's latest line per Arrow batch, to reduce shuffle skew from hot keys."""
    for lines in batches:
        yield lines.sort_values(["at", "line_id"]).drop_duplicates("mbid", keep="last")


def _compute_deltas(
    _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Upsert newer lines into a bucket's state, emitting new values and retracting old ones."""
    stored = {line[0]: line for line in zip(*(state.getOption or ()))}
    updates = {}
    for batch in batches:
        for line in batch.to_numpy()[:, : len(_LINE_STATE_TYPES)].tolist():
            latest = updates.get(line[0]) or stored.get(line[0])
            if latest is None or (line[1], line[2]) > (latest[1], latest[2]):
                updates[line[0]] = line
    if updates:
        state.update(tuple(map(list, zip(*(stored | updates).values()))))
        signed_lines = [(1, line) for line in updates.values()]
        signed_lines += [(-1, stored[mbid]) for mbid in updates if mbid in stored]
        deltas = [
            (country, sign, sign * n, sign * listeners)
            for sign, (*_, country, n, listeners) in signed_lines
        ]
        yield pd.DataFrame(deltas, columns=["country_lastfm", *_TOTALS])
