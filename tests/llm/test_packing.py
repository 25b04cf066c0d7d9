"""Test sequence packing: lossless round trips, sequence limits and the bin-packing heuristic."""

from collections import defaultdict

import numpy as np
import pytest

from countylens.llm import packing
from countylens.llm.packing import SequenceLimits
from countylens.llm.tokens import Encoder
from tests.llm.corpus import documents, edge_case_rows, get_executed_plan, random_text


def validate_sequences(segments, limits):
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sum(
            previous.length for previous in sequences[segment.sequence_id]
        )
        sequences[segment.sequence_id].append(segment)
    for sequence in sequences.values():
        assert sum(segment.length for segment in sequence) <= limits.tokens
        assert sum(segment.loss_tokens for segment in sequence) <= limits.loss_tokens
        assert len(sequence) <= limits.segments
    return sequences


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def test_packs_each_token_once_with_little_padding(spark, ids_of):
    rows = [(i, random_text(3 + i * 7 % 150, i)) for i in range(300)] + edge_case_rows()
    limits = SequenceLimits(256, 16, 256)
    packed_df = packing.pack_texts(documents(spark, rows), Encoder(0), limits)
    assert "Exchange" not in get_executed_plan(packed_df)
    segments = packed_df.collect()
    encoded = [(doc_id, ids_of(text) + [0]) for doc_id, text in rows]
    expected = [
        (doc_id, i, len(ids), ids[i : i + 256])
        for doc_id, ids in encoded
        for i in range(0, len(ids), 256)
    ]
    actual = [
        (
            segment.doc_id,
            segment.start,
            segment.doc_tokens,
            unpack_token_ids(segment.ids),
        )
        for segment in segments
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert sum(segment.length for segment in segments) > 0.98 * 256 * len(
        validate_sequences(segments, limits)
    )
    assert packed_df.filter("doc_id = 5").collect() == [
        segment for segment in segments if segment.doc_id == 5
    ]


def test_conversation_packing_respects_all_limits(spark, ids_of):
    # These conversation turns are synthetic.
    turns = [
        (
            conv_id,
            turn,
            ("user", "assistant")[turn % 2],
            random_text(1 + (conv_id * (turn + 3)) % 11, 10 * conv_id + turn),
        )
        for conv_id in range(60)
        for turn in range(1 + conv_id % 4)
    ]
    edge_cases = [
        turns[0],
        (70, 0, None, None),
        (None, 0, "assistant", "lost"),
        (71, None, "user", "unplaced"),
    ]
    turns_df = spark.createDataFrame(
        turns[::-1] + edge_cases,
        "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
    )
    limits = SequenceLimits(96, 3, 40)
    packed_df = packing.pack_examples(
        packing.build_conversation_examples(turns_df, Encoder(0)), limits, pool=25
    ).checkpoint()
    sequences = validate_sequences(packed_df.collect(), limits)

    expected = defaultdict(list)
    actual = defaultdict(list)
    for conv_id, _, role, text in turns + edge_cases[1:]:
        expected[conv_id] += [
            (token, role == "assistant") for token in ids_of(text) + [0]
        ]
    for segment in sorted(packed_df.collect(), key=lambda segment: segment.start):
        actual[segment.doc_id] += zip(
            unpack_token_ids(segment.ids), segment.loss_mask, strict=True
        )
        assert segment.loss_tokens == sum(segment.loss_mask)
    assert actual == expected

    for row in packing.assemble_sequences(packed_df, 96, pad_id=9).collect():
        segments, padding = sequences[row.sequence_id], 96 - row.n_tokens
        assert (
            row.input_ids
            == [
                token for segment in segments for token in unpack_token_ids(segment.ids)
            ]
            + [9] * padding
        )
        assert (
            row.loss_mask
            == [flag for segment in segments for flag in segment.loss_mask]
            + [False] * padding
        )
        assert (
            row.segment_ids
            == [i for i, segment in enumerate(segments, 1) for _ in segment.loss_mask]
            + [0] * padding
        )


def test_bin_packing_selects_feasible_item_with_max_dot_product():
    rng = np.random.default_rng(0)
    capacity = np.array([100, 4, 60])
    lengths = rng.integers(1, 100, 200)
    demands = np.column_stack(
        [lengths, np.ones(200, int), rng.integers(0, np.minimum(lengths, 60) + 1)]
    )
    weights = (demands / capacity).mean(axis=0)
    expected, bin_id, remaining = {}, 0, capacity
    while len(expected) < len(demands):
        if feasible := [
            item
            for item, size in enumerate(demands)
            if item not in expected and all(size <= remaining)
        ]:
            best = max(
                feasible,
                key=lambda item: weights
                @ (demands[item] / capacity * remaining / capacity),
            )
            expected[best], remaining = bin_id, remaining - demands[best]
        else:
            bin_id, remaining = bin_id + 1, capacity
    assert (
        dict(enumerate(packing.pack_bins_by_dot_product(demands, capacity)[0]))
        == expected
    )


def test_empty_input_returns_no_segments(spark):
    assert packing.pack_texts(documents(spark, []), Encoder(0)).collect() == []


def test_handles_missing_ids_and_loss_masks(spark):
    rows = [
        (1, None, None),
        (2, b"", []),
        (3, bytes(8), None),
        (4, bytes(8), [False, True]),
    ]
    examples_df = spark.createDataFrame(
        rows, "doc_id INT, ids BINARY, loss_mask ARRAY<BOOLEAN>"
    ).coalesce(1)
    segments_df = packing.pack_examples(examples_df).select(
        "doc_id", "loss_tokens", "loss_mask"
    )
    assert segments_df.collect() == [(3, 2, None), (4, 1, [False, True])]


def test_limits_must_be_positive():
    with pytest.raises(ValueError):
        SequenceLimits(segments=0)
