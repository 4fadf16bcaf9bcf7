"""Shuffle large numbers of wide rows as compressed columnar bundles.

Spark's row-based shuffle format takes several times as many bytes as a columnar encoding.
The task functions are closures, so executors don't need this package installed.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Maximum number of Arrow batches a task buffers at once. By default each has 10,000 rows.
MAX_BUFFERED_BATCHES = 10


def repartition_bundled(
    df: DataFrame, num_partitions: int, key: str, sort_by: Sequence[str]
) -> DataFrame:
    """Repartition like `df.repartition(num_partitions, key)`, using compressed bundles.

    `key` should have low cardinality, such as a date. `sort_by` should cluster similar rows,
    which improves compression.
    """
    sort_keys = [(name, "ascending") for name in (key, *sort_by)]

    def to_parquet_bytes(table: pa.Table) -> bytes:
        sink = pa.BufferOutputStream()
        pq.write_table(table, sink, compression="zstd", use_dictionary=False)
        return sink.getvalue().to_pybytes()

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while buffered := list(islice(batches, MAX_BUFFERED_BATCHES)):
            remaining = (
                pa.Table.from_batches(buffered).combine_chunks().sort_by(sort_keys)
            )
            bundles = []
            key_values, counts = remaining[key].value_counts().flatten()
            for count in counts.to_pylist():
                bundles.append(to_parquet_bytes(remaining.slice(0, count)))
                remaining = remaining.slice(count)
            yield pa.record_batch(
                [key_values, pa.array(bundles, pa.binary())], [key, "bundle"]
            )

    def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle in batch["bundle"]:
                yield from pq.ParquetFile(bundle.as_buffer()).iter_batches(
                    use_threads=False
                )

    bundled_df = df.mapInArrow(
        serialize, StructType([df.schema[key]]).add("bundle", "binary")
    )
    return bundled_df.repartition(num_partitions, key).mapInArrow(
        deserialize, df.schema
    )
