"""K-means clustering of counties by industry mix."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens import sqltext
from countylens.analysis.industry import sector_shares, collect_distinct_sectors
from countylens.frames import run_concurrently, create_small_df
from countylens.sources.tables import Tables
from countylens.workspace import checkpoint


def _fit_best_kmeans(
    features_df: DataFrame, num_clusters: int, num_restarts: int
) -> KMeansModel:
    """Fit k-means with several seeds and return the model with the fewest empty clusters, then the lowest cost."""

    def fit_with_seed(seed: int) -> tuple[int, float, int, KMeansModel]:
        model = KMeans(
            k=num_clusters, seed=seed, initSteps=3, maxIter=100, tol=1e-3
        ).fit(features_df)
        return (
            -sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
            seed,
            model,
        )

    return min(
        run_concurrently(features_df.sparkSession, fit_with_seed, range(num_restarts))
    )[-1]


def county_industry_clusters(
    spark: SparkSession, source: str, clusters: int = 5, restarts: int = 4
) -> DataFrame:
    """Cluster counties by sector payroll shares and return each county's cluster and distance to the centroid.

    Clusters are numbered from 1, ordered by their smallest county FIPS code.
    """
    counties = checkpoint(
        sector_shares(Tables(spark, source)).sortWithinPartitions("area_fips")
    )
    sectors = collect_distinct_sectors(counties)
    if not sectors:
        return create_small_df(
            spark,
            [],
            "area_fips STRING, top_sector STRING, cluster INT, distance DOUBLE",
        )

    mix_expr = f"transform(array({', '.join(map(sqltext.string, sectors))}), sector -> coalesce(shares[sector], 0D))"
    features_df = counties.selectExpr("*", f"{mix_expr} AS mix").withColumn(
        "features", array_to_vector("mix")
    )
    predictions_df = _fit_best_kmeans(features_df, clusters, restarts).transform(
        features_df
    )

    centroid_expr = (
        f"array({', '.join(f'avg(mix[{i}])' for i in range(len(sectors)))}) AS mean"
    )
    centroids = (
        predictions_df.groupBy("prediction")
        .agg(F.expr("min(area_fips) AS smallest"), F.expr(centroid_expr))
        .collect()
    )
    centroids.sort(key=lambda row: row.smallest)
    cluster_ids_expr = f"array({', '.join(str(row.prediction) for row in centroids)})"
    centroid_array_expr = (
        f"array({', '.join(sqltext.double_array(row.mean) for row in centroids)})"
    )
    squared_diffs_expr = f"zip_with(mix, {centroid_array_expr}[cluster - 1], (own, mean) -> (own - mean) * (own - mean))"
    distance_expr = (
        f"sqrt(aggregate({squared_diffs_expr}, 0D, (total, square) -> total + square))"
    )
    clustered_df = predictions_df.selectExpr(
        "*", f"int(array_position({cluster_ids_expr}, prediction)) AS cluster"
    )
    return clustered_df.selectExpr(
        "area_fips", "top_sector", "cluster", f"{distance_expr} AS distance"
    )
