"""Queries that run each operator on a source's tables with production settings and return compact, verifiable results.

A source is a directory of Parquet tables or ``database:<name>``. The tables are ``documents``, ``labels``,
``benchmark``, ``embeddings`` and ``conversations``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.llm.decontamination import find_contamination
from countylens.llm.documents import doc_id
from countylens.llm.jaccard_join import jaccard_join
from countylens.llm.licenses import COMMON_NOTICES, scan_licenses
from countylens.llm.line_dedup import find_repeated_lines
from countylens.llm.neighbours import find_nearest_neighbours
from countylens.llm.packing import (
    SequenceLimits,
    build_conversation_examples,
    pack_examples,
    pack_texts,
)
from countylens.llm.personal_data import LEARNED_KIND, SEED_REGEXES, find_personal_data
from countylens.llm.sharding import shuffle_into_shards
from countylens.llm.token_store import TokenStore
from countylens.llm.tokens import Encoder
from countylens.llm.toxicity import ToxicityModel, train_toxicity
from countylens.sources.tables import Tables
from countylens.workspace import new_folder_path

TOXICITY_THRESHOLD = 0.3


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a full table from a source."""
    return Tables(spark, source).read(name)


def packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences, returning one row per piece."""
    return pack_documents(table(spark, source, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 1,024-token sequences and return each piece's placement and token id checksum."""
    return _select_placements(pack_texts(docs, Encoder(end_id=0)))


def packed_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Pack all conversations into 2,048-token sequences, each with at most 8 segments and 1,280 assistant tokens."""
    examples = build_conversation_examples(
        table(spark, source, "conversations"), Encoder(end_id=0)
    )
    return _select_placements(
        pack_examples(examples, SequenceLimits(2048, 8, 1280))
    ).withColumnRenamed("doc_id", "conv_id")


def _select_placements(pieces: DataFrame) -> DataFrame:
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's licenses. Base columns cover the four most common notices; ``score`` is the restriction."""
    scanned = scan_licenses(table(spark, source, "documents"))
    common_notices = F.filter(
        "findings",
        lambda finding: (finding.kind == "notice")
        & finding.wording.isin(*COMMON_NOTICES),
    )
    return scanned.withColumn("common", common_notices).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(common)) AS n_base",
        "array_min(common.word) AS first_word",
        "array_max(common.word) AS last_word",
        "array_join(sort_array(array_distinct(flatten(common.families))), ',') AS base_labels",
        "array_join(families, ',') AS labels",
        "restriction AS score",
    )


def toxicity_model(spark: SparkSession, source: str) -> ToxicityModel:
    """Train the toxicity classifier on the labeled documents, excluding the holdout set."""
    return train_toxicity(
        table(spark, source, "documents"),
        table(spark, source, "labels").filter(~_is_held_out()),
    )


def _is_held_out() -> Column:
    return F.expr("crc32(string(doc_id)) % 4 <=> 2")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for toxicity. A quarter of the labels are held out to measure accuracy."""
    score = toxicity_model(spark, source).score(spark)
    scored = table(spark, source, "documents").select(
        doc_id(), _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def shuffled_shards(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all documents in random order to eight shards with balanced row counts, and return each one's location."""
    sharded = shuffle_into_shards(
        table(spark, source, "documents"),
        new_folder_path(spark, "shards", output),
        shards=8,
    )
    return sharded.selectExpr(
        "bigint(row.doc_id) AS doc_id",
        "coalesce(octet_length(row.text), 0) + 1L AS size",
        "crc32(coalesce(row.text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Summarize personal data per document: seed counts, a digest of the seed spans, and all spans as ``kind:start:end``."""

    def format_spans_sql(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    seed_spans_sql = f"filter(spans, span -> span.kind != '{LEARNED_KIND}')"
    return find_personal_data(table(spark, source, "documents")).documents.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in SEED_REGEXES
        ),
        f"sha2({format_spans_sql(seed_spans_sql)}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100, searching all embeddings."""
    vectors = table(spark, source, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 100 = 0"), k=10
    ).withColumnRenamed("distance", "score")


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's class and links, using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return jaccard_join(table(spark, source, "documents")).membership()


def stored_tokens(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read back each document's offset, length and checksum."""

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            checksums = [
                zlib.crc32(ids.astype("<u4"))
                for ids in batch["ids"].to_numpy(zero_copy_only=False)
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    store = TokenStore(spark, new_folder_path(spark, "tokens", output))
    store.write(table(spark, source, "documents"), Encoder(end_id=2))
    return store.documents().mapInArrow(
        compute_checksums,
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT",
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return find_repeated_lines(table(spark, source, "documents")).report()


def contaminated_documents(spark: SparkSession, source: str) -> DataFrame:
    """For each document, report the benchmark items it contains passages from."""
    return find_contamination(
        table(spark, source, "documents"), table(spark, source, "benchmark")
    ).report()
