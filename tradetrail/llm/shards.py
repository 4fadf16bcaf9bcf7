"""Route lookup requests and responses between any number of blocks and shards.

If each of a million blocks wrote to each of a million shards, a row would hold about one hash, and
a hot key present in every block would send a million rows to one task. Each block therefore writes
to a bounded number of hash ranges. When the shard count exceeds that fan-out, *relays* merge the
requests of a bounded number of senders for one range and forward them to its subranges, as in a
tree aggregation.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tradetrail.llm.packed import (
    RESPONSE_SCHEMA,
    REQUEST_SCHEMA,
    GroupedKeys,
    HashedKeys,
    build_responses,
    unpack_responses,
)

# Computes the response for a key from the sender's value, the value merged across all of the
# relay's senders, and the upstream response that the relay received.
ResolveFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class HashShards:
    """Partitions hashes into `2 ** bits` ranges; a task writes to at most `2 ** fan_out_bits`."""

    bits: int
    fan_out_bits: int

    def steps(self) -> list[int]:
        """Return the number of hash prefix bits used to route requests at each step."""
        n_steps = max(1, math.ceil(self.bits / self.fan_out_bits))
        return [math.ceil(self.bits * step / n_steps) for step in range(1, n_steps + 1)]

    def deliver(self, requests: DataFrame, merge: np.ufunc) -> DataFrame:
        """Route the blocks' requests through any relays and return the shard-level requests."""
        for step in range(1, len(self.steps())):
            requests = self._relay(requests, step, merge)[1]
        return requests

    def consult(
        self,
        requests: DataFrame,
        merge: np.ufunc,
        resolve: ResolveFn,
        respond: Callable[[DataFrame], DataFrame],
        step: int = 1,
    ) -> DataFrame:
        """Route requests to the shards, apply `respond`, and route responses back to the blocks."""
        if step == len(self.steps()):
            return respond(requests)

        def relay_responses(
            key: tuple, request_table: pa.Table, response_table: pa.Table
        ) -> pa.Table:
            grouped = GroupedKeys(keys := HashedKeys.of(request_table), merge)
            per_key_values = grouped.distinct.values, unpack_responses(
                response_table, key[0].as_py()
            )
            return build_responses(
                request_table,
                resolve(keys.values, *map(grouped.spread, per_key_values)),
            )

        relays, forwarded = self._relay(requests, step, merge)
        responses = self.consult(forwarded, merge, resolve, respond, step + 1).groupBy(
            "topic", "sender"
        )
        return relays.cogroup(responses).applyInArrow(
            relay_responses, from_arrow_schema(RESPONSE_SCHEMA)
        )

    def _relay(
        self, requests: DataFrame, step: int, merge: np.ufunc
    ) -> tuple[GroupedData, DataFrame]:
        """Return the requests grouped by relay and the merged requests that the relays forward.

        The number of relays equals the number of shards.
        """
        current_bits, next_bits = self.steps()[step - 1 : step + 1]

        def forward_requests(key: tuple, request_table: pa.Table) -> pa.Table:
            merged = GroupedKeys(HashedKeys.of(request_table), merge).distinct
            return merged.questions(key[0].as_py(), key[1].as_py(), next_bits)

        relay_id = F.shiftleft("shard", 32) + F.pmod(
            "sender", F.lit(2 ** (self.bits - current_bits))
        )
        relays = requests.withColumn("relay", relay_id).groupBy("topic", "relay")
        return relays, relays.applyInArrow(
            forward_requests, from_arrow_schema(REQUEST_SCHEMA)
        )
