"""Corpus-wide n-gram lookups that avoid shuffling document text.

Shuffling one row per word would move many times the size of the corpus. Instead, documents are
stored once, in blocks of bounded size. Each block sends its distinct hashes, sorted and packed, to
the shards that own them. Responses come back in the same order, so positions are never shuffled.
A frequent n-gram is sent only once per block, however often it occurs.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from tradetrail.llm.arrays import lengths_to_offsets
from tradetrail.llm.columns import id_order, unpack_row_struct
from tradetrail.llm.packed import RESPONSE_SCHEMA, REQUEST_SCHEMA, HashedKeys
from tradetrail.llm.shards import HashShards
from tradetrail.llm.words import mix64
from tradetrail.storage.scratch import ScratchSpace


@dataclass(frozen=True)
class BlockSizing:
    """Block size and shuffle fan-out settings. They do not affect results.

    A task needs about thirty times `block_bytes` of memory, and each block is stored as a file, so
    make blocks as large as memory allows. With the defaults, hashes are shuffled once for up to
    8 GB of text, twice for up to 8 TB, and three times for up to 8 PB.
    """

    block_bytes: int = 8 << 20
    fan_out_bits: int = 10


class BlockStore:
    """Documents in shared scratch storage, bucketed by block so that lookups don't shuffle them."""

    def __init__(
        self, docs_df: DataFrame, sizing: BlockSizing, min_shard_bits: int = 0
    ):
        text = F.col("text").cast("string")
        size_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8
        blocks_df = docs_df.select(
            _assign_block_id(size_bytes, sizing.block_bytes).alias("block"),
            F.monotonically_increasing_id().alias("place"),
            id_order().alias("id"),
            size_bytes.alias("size"),
            F.struct("*").withField("text", text).alias("row"),
        )
        scratch = ScratchSpace(docs_df.sparkSession)
        self._rows = scratch.save_bucketed(blocks_df, ["block"], compression="zstd")

        # Use at least as many shards as full blocks, so no shard receives more than a block sends.
        full_blocks = (
            self._rows.agg(F.sum("size")).first()[0] or 0
        ) // sizing.block_bytes
        self.shards = HashShards(
            max(full_blocks.bit_length(), min_shard_bits), sizing.fan_out_bits
        )

    def ask(
        self,
        key_fn: Callable[[pa.Table, pa.Table], Iterable[tuple[int, HashedKeys]]],
        responses_df: DataFrame | None = None,
    ) -> DataFrame:
        """Build each block's lookup requests for the topics and sorted distinct keys from `key_fn`.

        `key_fn` receives a block's `id` and `text`, in a stable order, and any previous responses.
        """
        bits = self.shards.steps()[0]
        schema = from_arrow_schema(REQUEST_SCHEMA)

        def build_requests(
            group_key: tuple, docs: pa.Table, responses: pa.Table
        ) -> pa.Table:
            topics = key_fn(docs.sort_by("place"), responses)
            block_id = group_key[0].as_py()
            return pa.concat_tables(
                keys.questions(topic, block_id, bits) for topic, keys in topics
            )

        def build_initial_requests(group_key: tuple, docs: pa.Table) -> pa.Table:
            return build_requests(group_key, docs, RESPONSE_SCHEMA.empty_table())

        blocks = self._rows.select("block", "place", "id", "row.text").groupBy("block")
        if responses_df is None:
            return blocks.applyInArrow(build_initial_requests, schema)
        return blocks.cogroup(responses_df.groupBy("sender")).applyInArrow(
            build_requests, schema
        )

    def annotate(
        self,
        annotate_fn: Callable[[pa.Table, pa.Table], dict],
        schema: str,
        responses_df: DataFrame,
    ) -> DataFrame:
        """Add the document columns that `annotate_fn` computes from a block and its responses."""
        added_schema = StructType.fromDDL(schema)
        arrow_schema = to_arrow_schema(added_schema)

        def annotate_block(docs: pa.Table, responses: pa.Table) -> pa.Table:
            docs = docs.sort_by("place")
            texts = pa.table({"id": docs["id"], "text": docs.flatten()["row.text"]})
            return pa.table(annotate_fn(texts, responses), arrow_schema).append_column(
                "row", docs["row"]
            )

        cogrouped = (
            self._rows.drop("size")
            .groupBy("block")
            .cogroup(responses_df.groupBy("sender"))
        )
        output_schema = StructType([*added_schema, self._rows.schema["row"]])
        return unpack_row_struct(
            cogrouped.applyInArrow(annotate_block, output_schema), *added_schema.names
        )


def _assign_block_id(size_bytes: Column, block_bytes: int) -> Column:
    """Split each partition into blocks of consecutive rows, each with a unique pseudorandom ID."""

    def assign_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        base_id = TaskContext.get().partitionId() << 32
        total_bytes = 0
        for batch in batches:
            offsets = total_bytes + lengths_to_offsets(batch.to_numpy())
            total_bytes = offsets[-1]
            block_ids = base_id + offsets[:-1] // block_bytes
            yield pa.array(mix64(block_ids.view(np.uint64)).view(np.int64))

    return F.arrow_udf(assign_ids, "long").asNondeterministic()(size_bytes)
