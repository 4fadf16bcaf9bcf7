"""Exact deduplication using an extendible hash index on shared storage, in plain DataFrame code.

A text's key is its hash. The directory maps a key's leading bits to a bucket. A bucket that exceeds
its capacity splits on one more bit, and the directory doubles if the bucket is already at global
depth. Each bucket is therefore a key range of bounded size, processed by one task. The task resolves
hash collisions by chaining and tests equality by comparing bytes, never by the hash alone.

Duplicates share a key, so splitting can't separate them. A bucket that they overfill gets overflow
pages, each with its own task, and only each page's representative rows are compared across pages.

The index is updated incrementally. New entries are appended to their buckets as new files, and
existing entries are rewritten only when their bucket splits. A batch becomes visible once its
version is committed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradetrail.llm.columns import (
    collapse_whitespace,
    id_order,
    row_hash,
    text_or_empty,
    unpack_row_struct,
)
from tradetrail.operators.groups import salted_join
from tradetrail.storage.folders import (
    Folder,
    VersionedRecord,
    Record,
    generate_unique_name,
)
from tradetrail.storage.scratch import ScratchSpace, create_scratch_folder

BUCKET_BYTES = 16 << 20
KEY_BITS = 63

# The directory has at most 2 ** MAX_DEPTH slots, which keeps it small enough to broadcast. Buckets
# that still exceed their capacity at this depth get overflow pages.
MAX_DEPTH = 22

# Per-entry overhead on top of the text, so that empty texts also count towards bucket size.
_ENTRY_BYTES = 100
_DIRECTORY_SCHEMA = "slot long, bucket int, first_page int, pages int"
_CHAIN_LINK_KEY = ["page", "key", "link"]


class Bucket(NamedTuple):
    """The range of keys whose first `depth` bits equal `prefix`."""

    depth: int
    prefix: int

    @property
    def number(self) -> int:
        """The bucket id: a 1 bit followed by the prefix. Stable across doublings and never reused."""
        return 1 << self.depth | self.prefix


class Directory:
    """A mapping from a key's first `depth` bits to its bucket."""

    def __init__(self) -> None:
        self.depth, self.slots = 0, [Bucket(0, 0)]

    def split(self, bucket: Bucket) -> None:
        if bucket.depth == self.depth:
            self.depth, self.slots = self.depth + 1, [
                b for b in self.slots for _ in range(2)
            ]
        width = 1 << (self.depth - bucket.depth - 1)
        for prefix in (2 * bucket.prefix, 2 * bucket.prefix + 1):
            child = Bucket(bucket.depth + 1, prefix)
            self.slots[prefix * width : (prefix + 1) * width] = [child] * width

    def rows(
        self, page_counts: Mapping[Bucket, int]
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (slot, bucket id, first page, page count) for each slot, in key order."""
        first_page = 0
        for bucket, slots in groupby(range(len(self.slots)), self.slots.__getitem__):
            yield from (
                (slot, bucket.number, first_page, page_counts.get(bucket, 1))
                for slot in slots
            )
            first_page += page_counts.get(bucket, 1)


class HashIndex:
    """An index with one entry per corpus row. The first entry for each text also stores the row.

    Texts are equal if they match after collapsing each run of ASCII whitespace to one space, with
    null treated as empty. Exactly one row is kept per distinct text, even among identical rows: the
    one with the lowest `doc_id`, with nulls ordered last. Texts may have any length.
    """

    def __init__(self, spark: SparkSession, path: str):
        """Open the index at `path`, at the latest version committed by `build` or `add`."""
        self._folder = Folder(spark, path)
        self._layout = _version_journal(self._folder).current()
        if not self._layout:
            raise FileNotFoundError(f"{path} holds no index")
        write_ids = self._layout["writes"]
        buckets_folder = self._folder / "buckets"
        self.last_batch = len(write_ids) - 1
        self.directory = _read_directory(self._folder, write_ids[-1])
        reader = spark.read.schema(StructType.fromJson(self._layout["schema"]))
        paths = [(buckets_folder / f"write={write_id}").path for write_id in write_ids]
        self.entries = (
            reader.option("basePath", buckets_folder.path).parquet(*paths).drop("write")
        )
        if self.last_batch:
            # Filter out buckets that have split. Their files remain for readers of older versions.
            self.entries = self.entries.join(
                F.broadcast(self.directory), "bucket", "semi"
            )

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = KEY_BITS,
    ) -> HashIndex:
        """Index `docs` in a new folder (a scratch folder by default). Texts are shuffled once."""
        spark = docs.sparkSession
        folder = Folder(spark, path) if path else create_scratch_folder(spark)
        if _version_journal(folder).current():
            raise FileExistsError(f"{folder.path} already holds an index")
        initial_layout = {
            "key_bits": key_bits,
            "bucket_bytes": bucket_bytes,
            "overflows": False,
        }
        _commit_layout(
            folder, {}, _write_batch(folder, initial_layout | {"writes": []}, docs)
        )
        return cls(spark, folder.path)

    def add(self, docs: DataFrame) -> HashIndex:
        """Append the `unseen` rows of `docs` as the next batch, and return the updated index.

        A text is kept from the first batch that contains it, regardless of ids, so earlier results
        never change and replaying a batch adds no rows. A failed batch leaves the index unchanged.
        This instance continues to read the version that it opened.
        """
        with ScratchSpace(docs.sparkSession) as scratch:
            new_docs = scratch.save(self._unseen(docs, scratch))
            _commit_layout(
                self._folder,
                self._layout,
                _write_batch(self._folder, self._layout, new_docs, self),
            )
        return HashIndex(docs.sparkSession, self._folder.path)

    def verdicts(self) -> DataFrame:
        """Return each row's `doc_id`, `keep_id`, `group_size`, `kept` and normalized text SHA-256."""
        return self._resolved().select(
            "doc_id", "keep_id", "group_size", "kept", "text_sha256"
        )

    def kept_rows(self, from_batch: int = 0) -> DataFrame:
        """Return the deduplicated rows, unmodified, from batch `from_batch` onwards.

        `build` writes batch 0, and each `add` writes the next batch.
        """
        representatives = self.entries.filter(
            F.col("kept") & (F.col("batch") >= from_batch)
        )
        return unpack_row_struct(self._resolved(representatives).filter("kept"))

    def unseen(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs` whose text is not yet in the index."""
        return self._unseen(docs, ScratchSpace(docs.sparkSession))

    def _unseen(self, docs: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Anti-join `docs` against the indexed texts.

        Materializing the keys gives Spark their size, so it can broadcast a small batch's keys
        instead of shuffling the indexed texts.
        """
        keyed_docs = _with_hash_key(docs, self._layout["key_bits"])
        keys = scratch.save(keyed_docs.select("key").distinct())
        indexed_texts = (
            self.entries.filter("kept")
            .join(keys, "key", "semi")
            .select("key", _normalized_content())
        )
        return unpack_row_struct(
            keyed_docs.withColumn("content", _normalized_content()).join(
                indexed_texts, indexed_texts.columns, "anti"
            )
        )

    def _resolved(self, entries: DataFrame | None = None) -> DataFrame:
        """Return entries with deduplication results reconciled across their bucket's overflow pages."""
        entries = self.entries if entries is None else entries
        if not self._layout["overflows"]:
            return entries
        join_keys = ["batch", *_CHAIN_LINK_KEY]
        representatives = self.entries.filter("overflows AND kept").select(
            *join_keys, "doc_id", "tie", "group_size", _normalized_content()
        )
        text_groups = representatives.groupBy("key", "content").agg(
            F.min("doc_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
            F.min(F.struct(id_order(), "tie", "page"))["page"].alias("keep_page"),
        )
        chain_links = representatives.select(*join_keys, "content")
        merged = salted_join(
            chain_links, text_groups, ["key", "content"], ["page"], salts=2
        )
        overflow_entries = (
            entries.filter("overflows")
            .drop("keep_id", "group_size")
            .join(merged.drop("content"), join_keys)
            .withColumn("kept", F.col("kept") & (F.col("page") == F.col("keep_page")))
        )
        return entries.filter("NOT overflows").unionByName(
            overflow_entries.drop("keep_page")
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one unmodified row per distinct text. See `HashIndex` for equality and tie-breaking."""
    return HashIndex.build(docs).kept_rows()


def _write_batch(
    folder: Folder,
    layout: Record,
    docs: DataFrame,
    existing_index: HashIndex | None = None,
) -> Record:
    """Write an uncommitted directory and entries, and return the layout that references them."""
    write_id = f"w{generate_unique_name()}"
    key_bits = layout["key_bits"]
    keyed_docs = _with_hash_key(docs, key_bits)
    entry_sizes = keyed_docs.select("key", _entry_size())
    if existing_index:
        expected_schema = existing_index.entries.schema["row"].dataType.simpleString()
        if docs.schema.simpleString() != expected_schema:
            raise ValueError(
                f"a batch must have the columns of the first: {expected_schema}"
            )
        entry_sizes = entry_sizes.union(
            existing_index.entries.select(entry_sizes.columns)
        )

    # Bucket sizes never decrease, so rebuilding the directory reproduces all earlier splits.
    directory, page_counts = _grow_directory(
        entry_sizes, layout["bucket_bytes"], key_bits
    )
    lines = (",".join(map(str, row)) for row in directory.rows(page_counts))
    folder.add_text(f"directory-{write_id}.csv", "\n".join(lines))
    slots = _read_directory(folder, write_id)
    unused_bits = key_bits - directory.depth

    num_partitions = sum(page_counts.get(bucket, 1) for bucket in set(directory.slots))
    entries = _assign_chain_links(
        _route_to_buckets(keyed_docs, slots, unused_bits), num_partitions
    )
    entries = entries.withColumn("batch", F.lit(len(layout["writes"])))
    if existing_index:
        rebucketed = _route_to_buckets(
            _filter_split_bucket_entries(existing_index, slots), slots, unused_bits
        )
        entries = entries.union(rebucketed.select(entries.columns))
    target = folder / "buckets" / f"write={write_id}"
    entries.write.partitionBy("bucket").parquet(target.path, compression="zstd")
    return layout | {
        "writes": [*layout["writes"], write_id],
        "overflows": layout["overflows"] or bool(page_counts),
        "schema": entries.schema.jsonValue(),
    }


def _filter_split_bucket_entries(
    existing_index: HashIndex, slots: DataFrame
) -> DataFrame:
    """Return the entries of buckets that have split. Literal bucket ids enable partition pruning."""
    split_buckets = (
        existing_index.directory.select("bucket")
        .subtract(slots.select("bucket"))
        .collect()
    )
    bucket_ids = ", ".join(str(row.bucket) for row in split_buckets) or "NULL"
    return existing_index.entries.filter(f"bucket IN ({bucket_ids})").drop("bucket")


def _version_journal(folder: Folder) -> VersionedRecord:
    return VersionedRecord(folder / "versions")


def _commit_layout(folder: Folder, expected_layout: Record, new_layout: Record) -> None:
    def compare_and_swap(current_layout: Record) -> Record:
        if current_layout != expected_layout:
            raise RuntimeError(f"the index at {folder.path} has changed; open it again")
        return new_layout

    _version_journal(folder).update(compare_and_swap)


def _entry_size() -> Column:
    return (
        F.octet_length(text_or_empty("row.text")).cast("long") + _ENTRY_BYTES
    ).alias("load")


def _normalized_content() -> Column:
    return collapse_whitespace(text_or_empty("row.text")).alias("content")


def _with_hash_key(docs: DataFrame, key_bits: int) -> DataFrame:
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    return rows.withColumn(
        "key", F.shiftrightunsigned(F.xxhash64(_normalized_content()), 64 - key_bits)
    )


def _read_directory(folder: Folder, write_id: str) -> DataFrame:
    return folder.spark.read.csv(
        (folder / f"directory-{write_id}.csv").path, _DIRECTORY_SCHEMA
    )


def _route_to_buckets(
    keyed_rows: DataFrame, directory: DataFrame, unused_bits: int
) -> DataFrame:
    with_slot = keyed_rows.withColumn("slot", F.shiftright("key", unused_bits))
    return with_slot.join(F.broadcast(directory), "slot", "left")


def _grow_directory(
    entry_sizes: DataFrame, bucket_bytes: int, key_bits: int
) -> tuple[Directory, dict[Bucket, int]]:
    """Split oversized buckets, and return the directory and the page counts of multi-page buckets.

    A single pass computes the size of every key prefix, and only oversized prefixes are collected.
    """
    max_depth = min(MAX_DEPTH, key_bits)
    total_size = F.sum("load").alias("load")
    leaf_sizes = entry_sizes.groupBy(
        F.shiftright("key", key_bits - max_depth).alias("cell")
    ).agg(total_size)
    oversized_prefixes = (
        leaf_sizes.withColumn(
            "depth", F.explode(F.sequence(F.lit(0), F.lit(max_depth)))
        )
        .groupBy(
            "depth", F.expr(f"shiftright(cell, {max_depth} - depth)").alias("prefix")
        )
        .agg(total_size, F.max("load").alias("inseparable"))
        .filter(F.col("load") > bucket_bytes)
    )
    directory, page_counts = Directory(), {}
    for depth, prefix, size, max_leaf_size in sorted(oversized_prefixes.collect()):
        if size - max_leaf_size > bucket_bytes:
            directory.split(Bucket(depth, prefix))
        elif size >= 2 * bucket_bytes:
            page_counts[Bucket(depth, prefix)] = size // bucket_bytes
    return directory, page_counts


def _assign_chain_links(bucketed_rows: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition by page, and number each key's distinct texts as the links of a collision chain.

    The salt that picks a row's page includes its input partition id, to spread identical rows.
    """
    salt = F.pmod(F.xxhash64("tie", F.spark_partition_id()), F.col("pages")).cast("int")
    partitioned = (
        bucketed_rows.withColumn("tie", row_hash(F.col("row")))
        .withColumn("page", F.col("bucket") + salt)
        .repartitionById(num_partitions, "page")
    )

    chain_window = Window.partitionBy("bucket", "page", "key").orderBy("content")
    duplicate_window = Window.partitionBy("bucket", *_CHAIN_LINK_KEY)
    is_representative = (
        F.row_number().over(duplicate_window.orderBy(F.asc_nulls_last("doc_id"), "tie"))
        == 1
    )
    return (
        partitioned.withColumn("content", _normalized_content())
        .withColumns(
            {
                "link": F.dense_rank().over(chain_window),
                "text_sha256": F.sha2("content", 256),
            }
        )
        .withColumn("kept", is_representative)
        .select(
            *_CHAIN_LINK_KEY,
            "doc_id",
            "tie",
            _entry_size(),
            F.min("doc_id").over(duplicate_window).alias("keep_id"),
            F.count("*").over(duplicate_window).alias("group_size"),
            "kept",
            "text_sha256",
            F.when(F.col("kept"), F.col("row")).alias("row"),
            (F.col("pages") > 1).alias("overflows"),
            "bucket",
        )
    )
