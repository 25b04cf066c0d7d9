"""Pack training examples into sequences subject to multiple capacity limits.

Implements vector bin packing with the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder 2011). Each
example consumes tokens, one segment, and loss tokens (tokens that contribute to the loss). Capping the last two
balances attention mask cost and each sequence's weight in the gradient, which matters for instruction data.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countylens.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_arrays,
    concat_ranges,
    chunk_texts,
    slice_text_batches,
    with_memory_release,
    unpack_arrays,
)
from countylens.llm.documents import doc_id, sanitize_text
from countylens.llm.tokens import (
    ENCODE_BATCH_BYTES,
    ID_BYTES,
    Encoder,
    unpack_ids,
    encode_packed_ids,
)

POOL_PIECES = 4096
_PLACEMENT_SCHEMA = """doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, loss_tokens BIGINT, ids BINARY,
    loss_mask ARRAY<BOOLEAN>, sequence_id BIGINT, offset BIGINT"""


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1")


def build_conversation_examples(
    turns: DataFrame,
    encoder: Encoder,
    loss_role: str = "assistant",
    turns_per_example: int = 256,
) -> DataFrame:
    """Build examples from turns (``conv_id``, ``turn``, ``role``, ``text``), with loss only on ``loss_role`` tokens.

    Each turn ends with the end token id, and ``doc_id`` is the conversation id. To bound example size, a
    conversation yields one example per ``turns_per_example`` turn numbers. Rows with the same turn number are
    deduplicated, keeping the maximum (role, text). A row with a null ``conv_id`` or ``turn`` becomes its own example.
    """
    turns = turns.selectExpr("bigint(conv_id) AS doc_id", "turn", "role", "text")
    has_key = F.col("doc_id").isNotNull() & F.col("turn").isNotNull()
    ids = encode_packed_ids(turns.sparkSession, encoder).alias("ids")

    def encode_turns(df: DataFrame) -> DataFrame:
        mask = F.array_repeat(
            F.col("role").eqNullSafe(loss_role),
            F.expr(f"int(length(ids) DIV {ID_BYTES})"),
        )
        return df.select("doc_id", "turn", "role", ids).withColumn("loss_mask", mask)

    deduplicated = (
        turns.filter(has_key)
        .groupBy("doc_id", "turn")
        .agg(F.expr("max(struct(role, text)) AS said"))
    )
    examples = (
        encode_turns(deduplicated.select("doc_id", "turn", "said.*"))
        .groupBy("doc_id", F.expr(f"turn DIV {turns_per_example}"))
        .agg(F.expr("sort_array(collect_list(struct(turn, ids, loss_mask))) AS turns"))
        .select(
            "doc_id",
            _concat_binaries("turns.ids").alias("ids"),
            F.flatten("turns.loss_mask").alias("loss_mask"),
        )
    )
    return examples.unionByName(
        encode_turns(turns.filter(~has_key)).select(examples.columns)
    )


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool: int = POOL_PIECES,
) -> DataFrame:
    """Pack examples (``doc_id``, packed ``ids``, ``loss_mask``) into sequences, returning one row per piece.

    An example is split into multiple pieces only if it does not fit in one sequence. The result has ``doc_id``,
    ``start`` (within the example), ``length``, ``doc_tokens``, ``loss_tokens``, ``ids``, ``loss_mask``,
    ``sequence_id`` and ``offset`` (within the sequence, without gaps). Sequence ids are unique but not consecutive.

    No shuffle is needed: each task packs its own pieces, ``pool`` at a time. Examples are sorted within each
    partition first, so a retried task produces the same packing.

    A null mask means that all tokens contribute to the loss. Null or empty ``ids`` produce no pieces. Duplicate
    rows and rows with a null ``doc_id`` are packed normally; other columns are ignored.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_texts(batch["ids"])
        )
        pieces = (
            _split_examples(
                chunk["doc_id"],
                *unpack_arrays(chunk["ids"], "<u4"),
                chunk["loss_mask"],
                limits,
            )
            for chunk in chunks
        )
        return _assign_sequences(pieces, limits, pool)

    df = examples.filter("ids IS NOT NULL").select(
        doc_id(), "ids", F.col("loss_mask").cast("array<boolean>")
    )
    return df.sortWithinPartitions("doc_id", F.xxhash64("ids", "loss_mask")).mapInArrow(
        pack_partition, _PLACEMENT_SCHEMA
    )


def pack_texts(
    docs: DataFrame,
    encoder: Encoder,
    limits: SequenceLimits = SequenceLimits(),
    pool: int = POOL_PIECES,
) -> DataFrame:
    """Tokenize and pack texts like ``pack_examples``, with one example per row and loss on every token.

    Null text is treated as empty. Tokenization and packing run in one step, so token ids are transferred between
    Python and Spark only once.
    """
    encode = encoder.shared(docs.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            _split_examples(
                chunk["doc_id"],
                *encode(chunk["text"]),
                pa.nulls(len(chunk), pa.list_(pa.bool_())),
                limits,
            )
            for chunk in slice_text_batches(batches, ENCODE_BATCH_BYTES)
        )
        return with_memory_release(_assign_sequences(pieces, limits, pool))

    df = docs.select(doc_id(), sanitize_text())
    return df.sortWithinPartitions("doc_id", F.xxhash64("text")).mapInArrow(
        pack_partition, _PLACEMENT_SCHEMA
    )


def assemble_sequences(pieces: DataFrame, length: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, padded to ``length``: ``input_ids``, ``loss_mask``, ``segment_ids`` (0 in padding)."""

    def pad(values: Column, pad_value: int | bool) -> Column:
        return F.concat(
            values,
            F.array_repeat(F.lit(pad_value), (length - F.col("n_tokens")).cast("int")),
        )

    parts = F.expr(
        "sort_array(collect_list(struct(offset, length, ids, loss_mask))) AS parts"
    )
    sequences = (
        pieces.withColumn(
            "loss_mask", F.expr("coalesce(loss_mask, array_repeat(true, int(length)))")
        )
        .groupBy("sequence_id")
        .agg(parts, F.expr("sum(length) AS n_tokens"))
    )
    segment_ids = F.expr(
        "flatten(transform(parts, (part, number) -> array_repeat(number + 1, int(part.length))))"
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        pad(unpack_ids(_concat_binaries("parts.ids")), pad_id).alias("input_ids"),
        pad(F.flatten("parts.loss_mask"), False).alias("loss_mask"),
        pad(segment_ids, 0).alias("segment_ids"),
    )


def _concat_binaries(array_sql: str) -> Column:
    return F.expr(
        f"aggregate({array_sql}, X'', (joined, part) -> concat(joined, part))"
    )


def _split_examples(
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    masks: pa.Array,
    limits: SequenceLimits,
) -> pa.RecordBatch:
    """Split examples, given as flat ``ids`` delimited by ``offsets``, into pieces that each fit in a sequence."""
    lengths = np.diff(offsets)
    has_mask = masks.is_valid().to_numpy(zero_copy_only=False)
    loss_mask = np.ones(len(ids), bool)
    loss_mask[concat_ranges(offsets[:-1][has_mask], lengths[has_mask])] = (
        masks.flatten().to_numpy(zero_copy_only=False)
    )
    loss_prefix_sum = lengths_to_offsets(loss_mask)
    within_loss_limit = np.diff(loss_prefix_sum[offsets]) <= limits.loss_tokens
    piece_size = np.where(
        within_loss_limit, limits.tokens, min(limits.tokens, limits.loss_tokens)
    )

    piece_counts = -(-lengths // piece_size)
    example_idx = offsets_to_segment_ids(lengths_to_offsets(piece_counts))
    start = (
        concat_ranges(np.zeros_like(piece_counts), piece_counts)
        * piece_size[example_idx]
    )
    piece_offsets = np.append(offsets[example_idx] + start, len(ids))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(example_idx),
            "start": start,
            "length": np.diff(piece_offsets),
            "doc_tokens": lengths[example_idx],
            "loss_tokens": np.diff(loss_prefix_sum[piece_offsets]),
            "ids": pack_arrays(ids, piece_offsets),
            "loss_mask": pa.ListArray.from_arrays(
                piece_offsets.astype(np.int32),
                loss_mask,
                mask=pa.array(~has_mask[example_idx]),
            ),
        }
    )


def _batch_into_pools(
    pieces: Iterable[pa.RecordBatch], pool_size: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in pieces:
        buffer = pa.concat_batches([buffer, batch]) if buffer else batch
        while len(buffer) >= pool_size:
            yield buffer[:pool_size]
            buffer = buffer[pool_size:]
    if buffer:
        yield buffer


def _assign_sequences(
    pieces: Iterable[pa.RecordBatch], limits: SequenceLimits, pool: int
) -> Iterator[pa.RecordBatch]:
    """Assign a ``sequence_id`` and ``offset`` to each piece in the current partition."""
    next_id = TaskContext.get().partitionId() << 33
    for batch in _batch_into_pools(pieces, pool):
        demands = np.column_stack(
            [batch["length"], np.ones(len(batch), np.int64), batch["loss_tokens"]]
        )
        bins, offsets = pack_bins_by_dot_product(demands, np.array(astuple(limits)))
        yield batch.append_column(
            "sequence_id", pa.array(next_id + bins)
        ).append_column("offset", pa.array(offsets))
        next_id += bins.max() + 1


def pack_bins_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and its offset within that bin, measured in the first resource.

    Bins are filled one at a time. Each step adds the item that fits and has the largest dot product with the
    remaining capacity, breaking ties by input order. Resources are weighted by scarcity.
    """
    weights = demands.mean(axis=0) / capacity.astype(float) ** 3
    bins = np.full(len(demands), -1)
    offsets = np.zeros(len(demands), np.int64)
    full_size_items = np.flatnonzero(demands[:, 0] == capacity[0])
    bins[full_size_items] = np.arange(len(full_size_items))
    bin_id = len(full_size_items)
    demands_by_resource = np.ascontiguousarray(demands.T, float)
    while len(candidates := np.flatnonzero(bins < 0)):
        remaining = capacity.copy()
        sizes = demands_by_resource.take(candidates, axis=1)
        while len(candidates):
            best = ((weights * remaining) @ sizes).argmax()
            item = candidates[best]
            bins[item], offsets[item] = bin_id, capacity[0] - remaining[0]
            remaining -= demands[item]
            fits = (sizes <= remaining[:, None]).all(axis=0)
            fits[best] = False
            candidates = candidates[fits]
            sizes = sizes.compress(fits, axis=1)
        bin_id += 1
    return bins, offsets
