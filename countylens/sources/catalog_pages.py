"""Extract loan file links from a publisher's catalog pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.functions.links import (
    extract_anchor_attribute,
    extract_anchor_tags,
    decode_entities,
    build_download_url,
)
from countylens.sources.tables import Tables


def extract_file_links(
    pages_df: DataFrame, attribute: str = "title", pattern: str = r"\.csv\z"
) -> DataFrame:
    """Return one row per anchor tag that has an ``href`` and a filename in ``attribute`` matching ``pattern``."""
    return (
        pages_df.select(
            "page_id", "url", F.explode(extract_anchor_tags("html")).alias("tag")
        )
        .withColumns(
            {
                "name": extract_anchor_attribute("tag", attribute),
                "href": extract_anchor_attribute("tag", "href"),
            }
        )
        .select(
            "page_id",
            "url",
            decode_entities("name").alias("filename"),
            decode_entities("href").alias("href"),
        )
        .filter(F.isnotnull("href") & F.rlike("filename", F.lit(pattern)))
        .select(
            "page_id",
            "filename",
            build_download_url("url", "href", "filename").alias("url"),
        )
    )


def find_pending_files(
    manifest_df: DataFrame, loaded_df: DataFrame, landed_df: DataFrame
) -> DataFrame:
    """Return the manifest files missing from ``loaded_df``, flagging those present in ``landed_df``."""
    return (
        manifest_df.groupBy("filename")
        .agg(F.min("url").alias("url"), F.count("*").alias("listings"))
        .join(loaded_df.select("filename").distinct(), "filename", "left_anti")
        .join(
            landed_df.selectExpr("filename", "true AS landed").distinct(),
            "filename",
            "left",
        )
        .fillna({"landed": False})
    )


def link_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Return every CSV file link on the catalog pages, with its download URL."""
    return extract_file_links(Tables(spark, source)["catalog_pages"])


def pending_files(spark: SparkSession, source: str) -> DataFrame:
    """Return the listed loan files that have not been downloaded, or have landed but are not yet loaded."""
    tables = Tables(spark, source)
    return find_pending_files(
        extract_file_links(tables["catalog_pages"]),
        tables["loans"],
        tables["loan_files"],
    )
