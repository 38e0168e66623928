"""Parquet tables with atomic writes: each write is committed as a single directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphline.session import BROADCAST_ROWS
from glyphline.sources.catalog import read_parquet
from glyphline.sources.folders import Folder, validate_name

_LAYER_NAME_FORMAT = "%012d-%012d"
_MAX_ID_RANGES = 32


class AppendTable:
    """An append-only table with idempotent writes: each named append is committed at most once.

    ``history`` is an optional read-only location of historical rows that are included in reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        history: str | None = None,
    ):
        self.spark, self.schema = spark, schema
        self.folder = Folder(spark, location)
        self._sources = [self.folder] + ([Folder(spark, history)] if history else [])

    def read(self) -> DataFrame:
        """Return a snapshot of the committed rows. Later appends are not visible in it."""
        return read_parquet(
            self.spark,
            self.schema,
            *(source.location for source in self._sources if source.exists()),
        )

    def append(
        self, name: str, build_df: Callable[[], DataFrame], also: str | None = None
    ) -> DataFrame:
        """Build and commit the named append unless it already exists, then return its committed rows.

        ``also`` is the DDL schema of any extra columns this append stores beyond the table schema.
        """
        committed = self.folder.commit(
            validate_name(name), lambda location: build_df().write.parquet(location)
        )
        return read_parquet(
            self.spark,
            f"{self.schema}, {also}" if also else self.schema,
            committed.location,
        )

    def last_append(self) -> DataFrame:
        """Return the rows of the append whose name sorts last."""
        return read_parquet(
            self.spark,
            self.schema,
            *(f"{self.folder.location}/{n}" for n in self.folder.names()[-1:]),
        )


class UpsertTable:
    """A merge-on-read table: upserts write only changed rows, and reads return the latest row per key.

    Each upsert adds a layer. Compaction is tiered: every ``fan_in`` layers in one tier are merged into one layer in
    the next, so read and write amplification are logarithmic in the number of upserts. Only one writer at a time is
    supported. Retrying the last upsert is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: Sequence[str],
        fan_in: int = 16,
    ):
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self.fan_in = fan_in
        self.folder = Folder(spark, location)
        # The (first, last) upsert sequence numbers in each layer, oldest layer first.
        self._layers: list[tuple[int, int]] = []

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows. Later upserts are not visible in it."""
        self._refresh()
        return self._merged(self._layers)

    def upsert(self, changes: DataFrame) -> DataFrame:
        """Upsert ``changes`` and return the committed rows. The input must have at most one row per key."""
        self._refresh()
        seq_no = self._next_number()
        self._add_layer(seq_no, seq_no, changes)
        span = 1
        while seq_no % (span * self.fan_in) == 0:
            span *= self.fan_in
        if span > 1:
            layers_to_compact = [
                layer for layer in self._layers if layer[1] > seq_no - span
            ]
            self._add_layer(
                layers_to_compact[0][0], seq_no, self._merged(layers_to_compact)
            )
        return self._merged([(seq_no, seq_no)])

    def _merged(self, layers: Sequence[tuple[int, int]]) -> DataFrame:
        df = read_parquet(
            self.spark,
            self.schema,
            *(
                f"{self.folder.location}/{_LAYER_NAME_FORMAT % layer}"
                for layer in layers
            ),
        )
        if len(layers) < 2:
            return df
        seq_no = F.regexp_extract("_metadata.file_path", r"-([0-9]+)/[^/]+\z", 1).cast(
            "bigint"
        )
        values = F.struct(*(name for name in df.columns if name not in self.keys))
        latest = df.groupBy(*self.keys).agg(F.max_by(values, seq_no).alias("latest"))
        return latest.select(*self.keys, "latest.*").select(*df.columns)

    def _add_layer(self, first: int, last: int, df: DataFrame) -> None:
        self.folder.commit(_LAYER_NAME_FORMAT % (first, last), df.write.parquet)
        self._note_layer(first, last)

    def _note_layer(self, first: int, last: int) -> None:
        self._layers = [
            *(layer for layer in self._layers if layer[1] < first),
            (first, last),
        ]

    def _next_number(self) -> int:
        return self._layers[-1][1] + 1 if self._layers else 1

    def _refresh(self) -> None:
        """Find the layers not superseded by compaction. List the directory only if the cache is empty or stale."""
        if (
            not self._layers
            or (
                self.folder
                / (_LAYER_NAME_FORMAT % (self._next_number(), self._next_number()))
            ).exists()
        ):
            layers = (tuple(map(int, name.split("-"))) for name in self.folder.names())
            for first, last in sorted(layers, key=lambda layer: (layer[1], -layer[0])):
                self._note_layer(first, last)


class DailyEventTable:
    """An event table partitioned by ``stored_day`` and deduplicated on ``event_id``.

    ``columns`` is the DDL schema of the non-partition columns.
    """

    def __init__(self, spark: SparkSession, location: str, columns: str):
        self.spark, self.columns = spark, columns
        self.folder = Folder(spark, location).create()

    def read(self) -> DataFrame:
        """Return all events. Filtering on ``stored_day`` enables partition pruning."""
        schema = f"{self.columns}, stored_day date, batch string"
        return (
            self.spark.read.schema(schema).parquet(self.folder.location).drop("batch")
        )

    def merge(self, events: DataFrame, batch_name: str) -> None:
        """Insert events not already in the table, writing a small number of files per day, sorted by ``event_id``."""
        new_events = events.dropDuplicates(["event_id"]).join(
            self._stored_ids(events), "event_id", "left_anti"
        )
        sorted_events = new_events.repartitionByRange(
            "stored_day", "event_id"
        ).sortWithinPartitions("stored_day", "event_id")
        self.folder.commit_by(
            sorted_events,
            "stored_day",
            lambda day: self.folder / f"stored_day={day}/batch={batch_name}",
        )

    def _stored_ids(self, events: DataFrame) -> DataFrame:
        """Return the stored IDs that the incoming events could duplicate.

        Duplicates share a ``stored_day``, so other partitions are not listed. Predicate pushdown also skips row groups
        outside the batch's ID ranges.
        """
        day_stats = (
            events.groupBy("stored_day")
            .agg(F.count("*"), F.min("event_id"), F.max("event_id"))
            .collect()
        )
        bounds_by_day = {
            day: bounds
            for day, _, *bounds in day_stats
            if (self.folder / f"stored_day={day}").exists()
        }
        stored_ids = read_parquet(
            self.spark,
            "event_id bigint",
            *(f"{self.folder.location}/stored_day={d}" for d in bounds_by_day),
        )
        predicates = (
            f"event_id >= {low}L AND event_id <= {high}L"
            for low, high in _coalesce_ranges(list(bounds_by_day.values()))
        )
        stored_ids = stored_ids.filter(" OR ".join(["false", *predicates]))
        if sum(n_events for _, n_events, *_ in day_stats) > BROADCAST_ROWS:
            return stored_ids
        # Broadcast small batches to avoid shuffling the stored IDs.
        return stored_ids.join(
            F.broadcast(events.select("event_id")), "event_id", "left_semi"
        )


def _coalesce_ranges(ranges: Sequence[Sequence[int]]) -> list[tuple[int, int]]:
    """Merge the input ranges into at most ``_MAX_ID_RANGES`` ranges that cover them."""
    groups = batched(sorted(ranges), len(ranges) // _MAX_ID_RANGES + 1)
    return [(group[0][0], max(high for _, high in group)) for group in groups]
