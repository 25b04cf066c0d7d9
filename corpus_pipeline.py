"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. ``sf_dir`` is the source of the ``documents``, ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.llm.batches import configure_arrow_batch_size
from countylens.llm.decontamination import find_contamination
from countylens.llm.jaccard_join import jaccard_join
from countylens.llm.line_dedup import find_repeated_lines
from countylens.llm.queries import (
    TOXICITY_THRESHOLD,
    pack_documents,
    table,
    toxicity_model,
)
from countylens.workspace import new_folder_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier flags as toxic. Null text is scored as an empty string.

    If there are too few labels to learn any weights, all documents are kept.
    """
    configure_arrow_batch_size(spark)
    model = toxicity_model(spark, sf_dir)
    return model.accepted(docs, TOXICITY_THRESHOLD) if len(model.weights) else docs


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents with no remaining lines are dropped; those that were already null or blank are kept.
    """
    return (
        find_repeated_lines(docs)
        .documents()
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per near-duplicate cluster. Repeated rows and blank texts count as duplicates."""
    configure_arrow_batch_size(spark)
    return jaccard_join(docs).one_per_class()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with null or empty text are kept."""
    configure_arrow_batch_size(spark)
    return find_contamination(docs, table(spark, sf_dir, "benchmark")).clean_documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, with one row per chunk. Null text yields only the EOS token."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet under ``output`` or the shared directory."""
    output_dir = new_folder_path(spark, "corpus", output)
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
