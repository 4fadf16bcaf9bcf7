"""Sorted hashes with integer values, compactly serialised for shuffles between blocks and shards.

A *request* row holds the hashes for one `topic`, `sender` and `shard`, where a shard is the range
of hashes that share the same leading bits. A *response* row holds one value per requested hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tradetrail.llm.arrays import lengths_to_offsets, run_offsets, run_slices

_ROUTING_FIELDS = [("topic", pa.int32()), ("sender", pa.int64()), ("shard", pa.int64())]
REQUEST_SCHEMA = pa.schema(
    [*_ROUTING_FIELDS, *((n, pa.binary()) for n in ("hashes", "checks", "values"))]
)
RESPONSE_SCHEMA = pa.schema(
    [*_ROUTING_FIELDS, ("values", pa.binary()), ("has_any", pa.bool_())]
)


class HashedKeys(NamedTuple):
    """Hashes and their `values`. `checks` holds extra hash bits for when 64 are not enough."""

    hashes: np.ndarray
    values: np.ndarray
    checks: np.ndarray | None = None

    @classmethod
    def of(cls, requests: pa.Table) -> HashedKeys:
        """Decode and concatenate the keys from the given request rows."""
        deltas = (
            _unpack_integers(value).view(np.uint64) for value in requests["hashes"]
        )
        hashes = np.concatenate([np.empty(0, np.uint64), *map(np.cumsum, deltas)])
        checks = (
            None
            if requests["checks"].null_count
            else _unpack_column(requests["checks"])
        )
        return cls(hashes, _unpack_column(requests["values"]), checks)

    def questions(self, topic: int, sender: int, shard_bits: int) -> pa.Table:
        """Encode the keys, which must be sorted, as one request row per non-empty shard."""

        def generate_rows() -> Iterator[dict]:
            shards = self.hashes >> 32 >> (32 - shard_bits)
            for shard_slice in run_slices(shards):
                yield {
                    "topic": topic,
                    "sender": sender,
                    "shard": int(shards[shard_slice.start]),
                    "hashes": _pack_integers(
                        np.diff(self.hashes[shard_slice], prepend=np.uint64(0))
                    ),
                    "checks": (
                        None
                        if self.checks is None
                        else _pack_integers(self.checks[shard_slice])
                    ),
                    "values": _pack_integers(self.values[shard_slice]),
                }

        return pa.Table.from_pylist(list(generate_rows()), REQUEST_SCHEMA)


class GroupedKeys:
    """Groups equal keys; `distinct` holds the sorted unique keys and their aggregated values."""

    def __init__(self, keys: HashedKeys, agg_func: np.ufunc):
        self._order = np.argsort(keys.hashes)
        hashes, checks = keys.hashes[self._order], None
        self._offsets = run_offsets(hashes)
        if keys.checks is not None:
            if len(run_offsets(hashes, keys.checks[self._order])) > len(self._offsets):
                self._order = np.lexsort([keys.checks, keys.hashes])
                self._offsets = run_offsets(hashes, keys.checks[self._order])
            checks = keys.checks[self._order[self._offsets[:-1]]]
        aggregated = agg_func.reduceat(keys.values[self._order], self._offsets[:-1])
        self.distinct = HashedKeys(hashes[self._offsets[:-1]], aggregated, checks)

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        """Map one value per distinct key back to the input keys, in their original order."""
        key_values = np.empty(len(self._order), group_values.dtype)
        key_values[self._order] = np.repeat(group_values, np.diff(self._offsets))
        return key_values


def build_responses(requests: pa.Table, values: np.ndarray) -> pa.Table:
    """Build one response row per request, given a value for each key in `HashedKeys.of(requests)`."""
    offsets = lengths_to_offsets(
        [_read_header(value)[0] for value in requests["values"]]
    )
    chunks = [values[start:stop].astype(np.int64) for start, stop in pairwise(offsets)]
    payload = {
        "values": list(map(_pack_integers, chunks)),
        "has_any": [chunk.any() for chunk in chunks],
    }
    return pa.table(
        {name: requests[name] for name, _ in _ROUTING_FIELDS} | payload, RESPONSE_SCHEMA
    )


def unpack_responses(responses: pa.Table, topic: int) -> np.ndarray:
    """Decode one sender's response values for `topic`, in the order of the requested keys."""
    return _unpack_column(
        responses.filter(pc.field("topic") == topic).sort_by("shard")["values"]
    )


def _pack_integers(numbers: np.ndarray) -> bytes:
    """Compress 64-bit integers one byte plane at a time, so small values take little space."""
    byte_width = max(1, (int(numbers.view(np.uint64).max()).bit_length() + 7) // 8)
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        byte_width * len(numbers)
    )
    planes = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in numbers.view(np.uint8).reshape(-1, 8).T[:byte_width]
    ]
    return b"".join([bytes([byte_width]), *planes, compressor.flush()])


def _read_header(packed: pa.Scalar) -> tuple[int, int]:
    """Return the number of integers in a packed value and their width in bytes."""
    buffer = packed.as_buffer()
    return zstandard.frame_content_size(buffer[1:]) // buffer[0], buffer[0]


def _unpack_integers(packed: pa.Scalar) -> np.ndarray:
    count, byte_width = _read_header(packed)
    planes = np.frombuffer(zstandard.decompress(packed.as_buffer()[1:]), np.uint8)
    numbers = np.zeros((count, 8), np.uint8)
    for byte_idx, plane in enumerate(planes.reshape(byte_width, count)):
        numbers[:, byte_idx] = plane
    return numbers.view(np.int64).ravel()


def _unpack_column(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *map(_unpack_integers, column)])
