"""A merge-on-read Parquet table that supports full overwrites and merges by key.

    <table>/data/layer=<number>-<id>/part=<month or bucket>/part-*
    <table>/journal/0000000007.json

The base layer is a full snapshot. A merge reads only the affected partitions and appends a delta
layer with only the changed rows. On read, later layers override earlier ones. As in
`DailyPartitionedTable`, a write is committed once the journal references it.
"""

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradetrail.frames import local_frame, union_all
from tradetrail.storage.folders import (
    COMPRESSION,
    Folder,
    VersionedRecord,
    Record,
    generate_unique_name,
)
from tradetrail.storage.scope import ISSUER, KeyScope, issuer_bucket
from tradetrail.storage.sieve import BloomFilter

# Tombstone flag: marks a row in a delta layer that deletes its key.
WITHDRAWN = "is_withdrawn"

# A table with more layers than this is compacted into a new snapshot.
MAX_LAYERS = 32

# Sorted files use small Parquet pages so that key lookups read little unrelated data.
PAGE_ROWS = 1000

# Delta layers totaling fewer bytes than this need no Bloom filter, since their keys are broadcast.
MIN_SIEVED_BYTES = 2_000_000

_PART = "part"


class ConcurrentWriteError(RuntimeError):
    """The table changed while a write to it was being prepared. Run the job again."""


def _get_month_key(date: dt.date) -> int:
    return date.year * 100 + date.month


def _build_partition_expr(column: str) -> Column:
    return (
        issuer_bucket() if column == ISSUER else F.year(column) * 100 + F.month(column)
    )


@dataclass(frozen=True)
class TableVersion:
    """A point-in-time view of a table, isolated from later writes."""

    data: Folder
    key: Sequence[str]
    state: Record

    @property
    def note(self) -> Record:
        """The metadata committed with the latest write."""
        return self.state.get("about", {})

    def read(self) -> DataFrame:
        return self._standing(None)

    def since(self, first: dt.date) -> DataFrame:
        """Return rows dated on or after `first`. The table must be partitioned by that date."""
        recent_df = self._standing(lambda month: month >= _get_month_key(first))
        return recent_df.filter(F.col(self.state["split_by"]) >= first)

    def matching(self, scope: KeyScope) -> DataFrame:
        """Return the rows within `scope`."""
        return scope.confirmed(self.candidates(scope), self.key)

    def candidates(self, scope: KeyScope) -> DataFrame:
        """Return a superset of the rows within `scope`, pruning partitions outside it."""
        split_by = self.state.get("split_by")
        partitions = None
        if split_by in scope.dates:
            partitions = map(_get_month_key, scope.dates[split_by])
        elif split_by == ISSUER:
            partitions = scope.issuer_buckets
        return self._standing(
            None if partitions is None else set(partitions).__contains__,
            scope.candidates,
        )

    def changes(self) -> DataFrame:
        return self._read_layers([self.state["changes"]], None).drop("layer")

    def _standing(
        self,
        partition_filter: Callable[[int], bool] | None,
        row_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Resolve the current rows, shuffling only those that a later layer may override."""
        base, *deltas = self.state["layers"]
        deltas = [layer for layer in deltas if self._folder(layer).names()]
        if not deltas:
            return row_filter(self._read_layers([base], partition_filter)).drop(
                WITHDRAWN, "layer"
            )
        delta_df = self._read_layers(deltas, partition_filter)

        def read_live_rows(*layers: str) -> DataFrame:
            return row_filter(
                self._read_layers(layers, partition_filter).filter(~F.col(WITHDRAWN))
            )

        def drop_superseded(rows: DataFrame, delta_df: DataFrame) -> DataFrame:
            key_conditions = [rows[name] == delta_df[name] for name in self.key]
            return rows.join(
                delta_df,
                [*key_conditions, rows["layer"] < delta_df["layer"]],
                "left_anti",
            )

        if sum(self._folder(layer).size() for layer in deltas) < MIN_SIEVED_BYTES:
            result_dfs = [
                drop_superseded(read_live_rows(base, *deltas), F.broadcast(delta_df))
            ]
        else:
            older_df = read_live_rows(base, *deltas[:-1])
            bloom_filter = BloomFilter.of(delta_df.select(*self.key))
            retained_df = drop_superseded(bloom_filter.passing(older_df), delta_df)
            result_dfs = [
                bloom_filter.ruled_out(older_df),
                retained_df,
                read_live_rows(deltas[-1]),
            ]
        return union_all(result_dfs).drop(WITHDRAWN, "layer")

    def _folder(self, layer: str) -> Folder:
        return self.data / f"layer={layer}"

    def _read_layers(
        self, layers: Sequence[str], partition_filter: Callable[[int], bool] | None
    ) -> DataFrame:
        schema = StructType.fromJson(self.state["schema"])
        schema.add(WITHDRAWN, "boolean").add("layer", "string")
        folders = [self._folder(layer) for layer in layers]
        if self.state.get("split_by"):
            folders = [
                folder / name
                for folder in folders
                for name in folder.names()
                if partition_filter is None
                or partition_filter(int(name.removeprefix(f"{_PART}=")))
            ]
        if not folders:
            return local_frame(self.data.spark, [], schema)
        reader = self.data.spark.read.schema(schema).option("basePath", self.data.path)
        return reader.parquet(*(folder.path for folder in folders)).select(
            *schema.names
        )


class KeyedTable:
    """A table whose non-null `key` columns uniquely identify a row. Only merges require a key.

    `split_by` is the key column to partition by: a date for monthly partitions, or the issuer for
    buckets. Files in a partitioned table are sorted by key.
    """

    def __init__(
        self, folder: Folder, key: Sequence[str] = (), split_by: str | None = None
    ):
        if split_by not in (None, *key):
            raise ValueError(
                f"{split_by} must be in the key, so that no row moves between parts"
            )
        self.spark = folder.spark
        self.key = list(key)
        self._split_by = split_by
        self._data = folder / "data"
        self._journal = VersionedRecord(folder / "journal")

    def exists(self) -> bool:
        return bool(self._journal.current())

    def version(self) -> TableVersion:
        state = self._journal.current()
        if not state:
            raise FileNotFoundError(f"nothing has been written to {self._data.path}")
        return TableVersion(self._data, self.key, state)

    def read(self) -> DataFrame:
        """Read the current rows, isolated from later writes."""
        return self.version().read()

    def matching(self, scope: KeyScope) -> DataFrame:
        return self.version().matching(scope)

    def last_changes(self) -> DataFrame:
        """Return the rows inserted, updated or deleted by the latest write, with `is_withdrawn`."""
        return self.version().changes()

    def note(self) -> Record:
        """Return the metadata committed with the latest write."""
        return self.version().note if self.exists() else {}

    def replace(
        self, rows: DataFrame, metadata: Record | None = None, is_arranged: bool = False
    ) -> None:
        """Overwrite the whole table with `rows`.

        Set `is_arranged` to skip the shuffle when they come directly from a table of this layout.
        """
        state = self._journal.current()
        flagged_df = rows.withColumn(WITHDRAWN, F.lit(False))
        layer = self._write_layer(0, flagged_df, self._split_by, is_arranged)
        layout = {"schema": rows.schema.jsonValue(), "split_by": self._split_by}
        self._commit(
            state, **layout, layers=[layer], changes=layer, about=metadata or {}
        )

    def forget(self) -> None:
        """Logically drop the table, leaving its data files unreferenced."""
        self._journal.update(lambda _: {})

    def upsert(self, rows: DataFrame) -> None:
        """Insert `rows`, replacing stored rows with the same key."""
        state = self._journal.current()
        if state:
            self._merge(state, rows.withColumn(WITHDRAWN, F.lit(False)), None)
        else:
            self.replace(rows)

    def sync(
        self, rows: DataFrame, scope: KeyScope, metadata: Record | None = None
    ) -> None:
        """Replace the stored rows within `scope` with `rows`, writing only the changes."""
        state = self._journal.current()
        if not state:
            self.replace(rows, metadata)
            return
        row_struct = F.struct(*rows.columns)
        old_df = self.matching(scope).select(*self.key, row_struct.alias("old"))
        new_df = rows.select(*self.key, row_struct.alias("new"))
        changes = (
            old_df.join(new_df, self.key, "full")
            .filter(~F.col("old").eqNullSafe(F.col("new")))
            .select(
                F.coalesce("new", "old").alias("row"),
                F.col("new").isNull().alias(WITHDRAWN),
            )
            .select("row.*", WITHDRAWN)
        )
        self._merge(state, changes, metadata)

    def compact(self) -> None:
        """Compact all layers into one snapshot without changing the table's contents."""
        version = self.version()
        rows = version.read().withColumn(WITHDRAWN, F.lit(False))
        snapshot = self._write_layer(0, rows, version.state.get("split_by"))
        self._commit(version.state, layers=[snapshot])

    def unused(self) -> list[str]:
        """Return the folders of obsolete or uncommitted layers."""
        state = self._journal.current()
        layers = [*state["layers"], state["changes"]] if state else []
        return self._data.paths_other_than(f"layer={layer}" for layer in layers)

    def _merge(
        self, state: Record, changes: DataFrame, metadata: Record | None
    ) -> None:
        if not self.key:
            raise ValueError(f"{self._data.path} has no key to merge by")
        layer = self._write_layer(len(state["layers"]), changes, state.get("split_by"))
        self._commit(
            state, layers=[*state["layers"], layer], changes=layer, about=metadata or {}
        )
        if len(state["layers"]) >= MAX_LAYERS:
            self.compact()

    def _write_layer(
        self,
        layer_index: int,
        rows: DataFrame,
        split_by: str | None,
        is_arranged: bool = False,
    ) -> str:
        """Write a layer and return its name.

        Rebalancing colocates each partition's rows and splits large partitions across tasks.
        """
        layer = f"{layer_index:04d}-{generate_unique_name()}"
        writer = rows.write
        if split_by:
            rows = rows.withColumn(_PART, _build_partition_expr(split_by))
            if not is_arranged:
                rows = rows.hint("rebalance", _PART).sortWithinPartitions(
                    _PART, *self.key
                )
            writer = rows.write.partitionBy(_PART).option(
                "parquet.page.row.count.limit", PAGE_ROWS
            )
        writer.parquet((self._data / f"layer={layer}").path, compression=COMPRESSION)
        return layer

    def _commit(self, expected_state: Record, **changes: object) -> None:
        def apply_changes(current_state: Record) -> Record:
            if current_state != expected_state:
                raise ConcurrentWriteError(self._data.path)
            return current_state | changes

        self._journal.update(apply_changes)
