"""Test the pipeline end to end on synthetic cases, and the queries on sample tables. The toxic term is fictitious."""

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from countylens.llm import queries
from tests.llm.corpus import random_text, random_words
from tests.llm.test_personal_data import reference_seed_spans

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "row": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def write_corpus(directory, docs, toxic_ids, benchmark_texts):
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": text and len(text) or None}
        for doc_id, text in docs
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in toxic_ids)} for doc_id, _ in docs
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), directory / "documents.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(labels, LABELS_SCHEMA), directory / "labels.parquet"
    )
    benchmark = {
        "item_id": pa.array(range(len(benchmark_texts)), pa.int64()),
        "text": pa.array(benchmark_texts, pa.string()),
    }
    pq.write_table(pa.table(benchmark), directory / "benchmark.parquet")
    return str(directory)


def test_each_stage_removes_expected_documents(spark, tmp_path, ids_of):
    clean = [
        (i, f"{random_text(40, i)}\n{random_text(40, 500 + i)}") for i in range(300)
    ]
    toxic = [(1000 + i, f"{random_text(30, 1000 + i)} grobnik") for i in range(40)]
    benchmark_text = random_text(30, 5000)
    unique_line = random_text(20, 5001)
    rewrapped = "\n".join(
        " ".join((random_words(40, 7) + random_words(40, 507))[i : i + 16])
        for i in range(0, 80, 16)
    )
    injected = [
        (2000, clean[5][1]),
        (2001, f"{unique_line}\n{random_text(40, 6)}"),
        (2002, rewrapped),
        (2003, f"so {benchmark_text}"),
    ]
    edge_cases = [clean[9], (3000, None), (3001, ""), (None, random_text(30, 5002))]
    source = write_corpus(
        tmp_path, clean + toxic + injected + edge_cases, dict(toxic), [benchmark_text]
    )

    segments = corpus_pipeline.run(spark, source, str(tmp_path / "out")).collect()
    remaining_ids, (run_dir,) = {
        doc_id for doc_id, _ in clean + toxic + injected + edge_cases
    }, (tmp_path / "out").iterdir()
    for (stage_name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [set(dict(toxic)), {2000}, {2002, 3001}, {2003}]
    ):
        stage_table = pq.read_table(run_dir / stage_name)
        remaining_ids -= removed_ids
        assert (
            stage_table.column_names == DOCUMENTS_SCHEMA.names
            and set(stage_table["doc_id"].to_pylist()) == remaining_ids
        )
    assert len(stage_table) == len(remaining_ids)
    assert {
        "doc_id": 2001,
        "text": unique_line,
        "row": None,
        "n_chars": len(unique_line),
    } in stage_table.to_pylist()
    expected_lengths = {
        row["doc_id"]: len(ids_of(row["text"])) + 1 for row in stage_table.to_pylist()
    }
    assert {segment.doc_id: segment.length for segment in segments} == expected_lengths


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).collect() == []
    )


@pytest.fixture(scope="module")
def texts(sample):
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4"))


def test_token_checksums_on_sample(spark, sample, texts, ids_of):
    token_ids = {doc_id: ids_of(text) for doc_id, text in texts.items()}
    offset = 0
    expected = []
    for doc_id in sorted(token_ids):
        expected.append(
            (
                doc_id,
                offset,
                len(token_ids[doc_id]) + 1,
                checksum(token_ids[doc_id] + [2]),
            )
        )
        offset += len(token_ids[doc_id]) + 1
    assert sorted(queries.stored_tokens(spark, sample).collect()) == expected

    segments = queries.packed_documents(spark, sample).collect()
    for segment in segments:
        assert segment.ids_crc32 == checksum(
            (token_ids[segment.doc_id] + [0])[segment.start :][: segment.length]
        )
    assert (
        offset
        == sum(segment.length for segment in segments)
        > 0.98 * 1024 * len({segment.sequence_id for segment in segments})
    )


def test_sharding_on_sample(spark, sample, texts):
    actual = queries.shuffled_shards(spark, sample).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in actual) == sorted(expected) and {
        row.shard for row in actual
    } == set(range(8))


def test_personal_data_detection_on_sample(spark, sample, texts):
    results = queries.personal_data_spans(spark, sample).collect()
    assert len(results) == len(texts)
    for row in results:
        seed_spans = [
            ":".join(map(str, span)) for span in reference_seed_spans(texts[row.doc_id])
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(seed_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(seed_spans)
        assert set(seed_spans) <= set(row.spans.split(","))


def test_license_detection_on_sample(spark, sample, texts):
    results = queries.document_licenses(spark, sample).collect()
    assert len(results) == len(texts) and any(row.n_base for row in results)
    for row in results:
        assert (
            (row.n_base > 0) == (row.first_word is not None) == (row.base_labels != "")
        )
        if "CC BY-NC" in texts[row.doc_id]:
            assert "cc-by" in row.base_labels.split(",") and {
                "cc-by",
                "cc-by-nc",
            } <= set(row.labels.split(","))


def test_toxicity_accuracy_on_held_out_sample(spark, data_root):
    # Half of the toxic texts use rare words, and only the largest sample has enough occurrences to learn them.
    source = str(data_root / "sf0.1")
    held_out_df = queries.toxicity_scores(spark, source).filter("held_out")
    results = held_out_df.join(
        queries.table(spark, source, "labels"), "doc_id"
    ).collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 4 == 2 for row in results)
    assert np.mean([row.predicted == row.toxic for row in results]) > 0.95
