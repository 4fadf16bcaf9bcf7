"""Format chosen/rejected conversation pairs for preference training.

The common prefix of turns is rendered once, as the prompt. The remaining turns on each side form
that side's completion, with a loss mask that covers only the assistant's messages.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetrail.llm.arrays import sliced_batch_udf, unflatten_values, lengths_to_offsets
from tradetrail.llm.bpe import Vocabulary
from tradetrail.llm.columns import id_order, text_or_empty, unpack_row_struct
from tradetrail.operators.groups import compute_rank_offsets, with_rank
from tradetrail.storage.scratch import materialize

TURNS_PER_CHUNK = 1024
SIDES = ("chosen", "rejected")

_TURN_KEY = ["pair", "side", "turn"]
_TURN_COLUMNS = [*_TURN_KEY, "digest"]
_SPANS_TYPE = "array<struct<start long, stop long>>"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as `opening`, its role, `after_role`, its text and `closing`."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.opening), turn["role"], F.lit(self.after_role))

    def body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.closing))

    def render(self, turns: Column) -> Column:
        rendered = F.transform(
            turns, lambda turn: F.concat(self.header(turn), self.body(turn))
        )
        return F.array_join(rendered, "")

    def mask(self, turns: Column) -> Column:
        """Return the character spans of the `trained_role` message bodies in `render(turns)`."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["end"] + F.length(self.header(turn))
            stop = start + F.length(self.body(turn))
            span = F.struct(start.alias("start"), stop.alias("stop"))
            appended = F.array_append(acc["spans"], span)
            spans = F.when(turn["role"] == self.trained_role, appended).otherwise(
                acc["spans"]
            )
            return F.struct(stop.alias("end"), spans.alias("spans"))

        initial = F.struct(
            F.lit(0).cast("long").alias("end"),
            F.array().cast(_SPANS_TYPE).alias("spans"),
        )
        return F.aggregate(turns, initial, accumulate_spans)["spans"]


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Build a preference pair per `conv_id` from two tables of `conv_id`, `turn`, `role`, `text`.

    Each row has the `prompt` (the first `n_prompt_turns` shared turns) and, for each side, the
    completion and its loss mask as character spans. A pair is `usable` if both completions contain
    a trainable turn, which excludes identical conversations and pairs with a missing side.
    Conversations longer than `turns_per_row` turns are chunked into multiple rows; concatenate
    their strings in `part` order to reassemble them.

    Sides are aligned by turn position, not by turn number. Null turn numbers sort last, ties are
    broken in an arbitrary but deterministic order, and duplicate rows are dropped. Null text is
    treated as empty, a null role as "unknown", and all null ids as one conversation. Text is never
    truncated or escaped, and special tokens in it can't shift a mask. Other columns are dropped.
    """
    turns = _prepare_turns(chosen, "chosen").union(_prepare_turns(rejected, "rejected"))
    positioned_turns = turns.join(
        _compute_turn_positions(turns, template), _TURN_COLUMNS
    )
    sorted_turns = F.array_sort(
        F.collect_set(F.struct("place", "side", "role", "text"))
    ).alias("turns")
    chunk_index = F.expr(f"place DIV {turns_per_row:d}").alias("part")
    chunks = positioned_turns.groupBy(
        "pair", chunk_index, "n_prompt_turns", "usable"
    ).agg(sorted_turns)

    def filter_turns(side: str, in_prompt: bool) -> Column:
        def predicate(turn: Column) -> Column:
            return (turn["side"] == side) & (
                (turn["place"] < F.col("n_prompt_turns")) == in_prompt
            )

        return F.filter("turns", predicate)

    return chunks.select(
        "pair.conv_id",
        "part",
        "n_prompt_turns",
        "usable",
        template.render(filter_turns("chosen", in_prompt=True)).alias("prompt"),
        *(
            template.render(filter_turns(side, in_prompt=False)).alias(side)
            for side in SIDES
        ),
        *(
            template.mask(filter_turns(side, in_prompt=False)).alias(f"{side}_mask")
            for side in SIDES
        ),
    )


def tokenize_preferences(formatted: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `prompt_ids` and, per side, token ids (`_ids`) and a 0/1 per-token loss mask (`_loss`).

    Completions are split at mask boundaries before encoding, so no token crosses a boundary.
    """

    def encode_segments(segment_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(segment_lists.value_lengths().to_numpy())
        return unflatten_values(
            vocabulary.encode_batch(segment_lists.flatten()), offsets
        )

    encode_udf = sliced_batch_udf(encode_segments, "array<array<int>>")
    encoded = formatted.select(
        F.struct("*").alias("row"),
        encode_udf(F.array("prompt"))[0].alias("prompt_ids"),
        *(
            encode_udf(_split_at_spans(F.col(side), F.col(f"{side}_mask"))).alias(side)
            for side in SIDES
        ),
    )
    token_columns = {}
    for side in SIDES:
        loss_mask = F.transform(side, lambda ids, i: F.array_repeat(i % 2, F.size(ids)))
        token_columns |= {
            f"{side}_ids": F.flatten(side),
            f"{side}_loss": F.flatten(loss_mask),
        }
    return unpack_row_struct(
        encoded.withColumns(token_columns), "prompt_ids", *token_columns
    )


def _split_at_spans(text: Column, spans: Column) -> Column:
    """Split text at span boundaries, so that the odd-indexed segments are the spans."""
    bounds = F.flatten(
        F.transform(spans, lambda span: F.array(span["start"], span["stop"]))
    )
    starts = F.concat(F.array(F.lit(0)), bounds)
    stops = F.concat(bounds, F.array(F.length(text)))
    return F.zip_with(
        starts, stops, lambda start, stop: F.substr(text, start + 1, stop - start)
    )


def _prepare_turns(conversations: DataFrame, side: str) -> DataFrame:
    """Normalise and hash turns, wrapping `conv_id` in a struct to make a null-safe join key."""
    role = F.coalesce(F.col("role").cast("string"), F.lit("unknown"))
    text = text_or_empty()
    return conversations.select(
        F.struct("conv_id").alias("pair"),
        F.lit(side).alias("side"),
        id_order("turn").alias("turn"),
        F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 224)).alias(
            "digest"
        ),
        role.alias("role"),
        text.alias("text"),
    )


def _compute_turn_positions(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute each turn's index in its side (`place`) and its pair's `n_prompt_turns` and `usable`.

    Compares digests rather than full text. Each window partition is limited to one bucket of turn
    numbers or of tied turns.
    """
    is_trained = (F.col("role") == template.trained_role).alias("is_trained")
    turn_keys = materialize(turns.select(*_TURN_COLUMNS, is_trained).distinct())
    bucketed = turn_keys.withColumn("stretch", F.shiftright("turn", 10))
    rank_offsets = materialize(
        compute_rank_offsets(bucketed, ["pair", "side"], "stretch", ["turn"])
    )
    with_offsets = turn_keys.join(rank_offsets, _TURN_KEY)
    digest = F.col("digest")
    is_tied = F.col("ties") > 1
    tied = with_rank(
        with_offsets.filter(is_tied),
        "rank",
        _TURN_KEY,
        F.substring(digest, 1, 2),
        digest,
    )
    ranked = tied.union(with_offsets.filter(~is_tied).withColumn("rank", F.lit(1)))
    positions = materialize(
        ranked.selectExpr(*turn_keys.columns, "rows_before + rank - 1 AS place")
    )

    sides_match = (F.count("*") == 2) & (F.min("digest") == F.max("digest"))
    trained_flags = [
        F.bool_or(F.col("is_trained") & (F.col("side") == s)).alias(s) for s in SIDES
    ]
    compared = positions.groupBy("pair", "place").agg(
        sides_match.alias("agrees"), *trained_flags
    )
    prefix_len = F.coalesce(
        F.min(F.when(~F.col("agrees"), F.col("place"))), F.count("*")
    )
    last_trained = [
        F.max(F.when(F.col(side), F.col("place")).otherwise(-1)) for side in SIDES
    ]
    pair_stats = compared.groupBy("pair").agg(
        prefix_len.alias("n_prompt_turns"),
        (F.least(*last_trained) >= prefix_len).alias("usable"),
    )
    return materialize(
        positions.drop("is_trained").join(materialize(pair_stats), "pair")
    )
