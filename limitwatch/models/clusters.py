"""Cluster similar accounts to compare response rates and design targeted offers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwatch.functions.checks import holds
from limitwatch.models.propensity import share_of_limit
from limitwatch.operators.accounts import ACCOUNT, distinct_accounts
from limitwatch.operators.skew import join_by_account
from limitwatch.runtime import checkpoint_dataframe, resolve_output_dir
from limitwatch.sources.store import StoredTable
from limitwatch.sources.tables import read_tables

_INPUT_COLUMNS = ("credit_limit", "balance", "risk_score")
# Before fitting centroids, points are binned on a grid with this many cells per standard deviation.
_CELLS_PER_STDDEV = 6


def _build_features() -> dict[str, Column]:
    return {
        "log_limit": F.log(F.col("credit_limit").cast("double")),
        "limit_use": share_of_limit(F.col("balance")),
        "risk": F.col("risk_score").cast("double"),
    }


def _standardize_features(accounts: DataFrame) -> list[Column]:
    """Scale each feature to zero mean and unit variance across accounts, or to 0 if constant."""
    features = list(_build_features().values())
    stats = accounts.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in features)
    ).first()
    return [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]


def _fit_centroids(
    accounts: DataFrame, features: list[Column], k: int, seed: int
) -> list[list[float]]:
    """Fit k-means on the grid cell means, weighted by account count.

    Every account contributes, but the accounts are scanned once rather than once per iteration.
    """
    grid = [
        F.floor(x * _CELLS_PER_STDDEV).alias(f"cell_{i}")
        for i, x in enumerate(features)
    ]
    cells = checkpoint_dataframe(
        accounts.groupBy(*grid).agg(
            array_to_vector(F.array(*map(F.avg, features))).alias("features"),
            F.count("*").alias("accounts"),
        )
    )
    centroids = [cell.features for cell in cells.take(k + 1)]
    if len(centroids) > k:
        kmeans = KMeans(k=k, seed=seed, weightCol="accounts", maxIter=60, tol=0.01)
        centroids = kmeans.fit(cells).clusterCenters()
    return sorted(list(map(float, centroid)) for centroid in centroids) or [
        [0.0] * len(features)
    ]


def cluster_accounts(
    base: DataFrame, call_record: DataFrame, k: int = 6, seed: int = 0
) -> DataFrame:
    """Assign a `cluster_id` to each distinct, non-null (account, limit, balance, risk score) row.

    The features are log credit limit, credit utilization and risk score. Clusters are numbered in
    ascending order of limit. `responded` is included for reporting and is not used for clustering.
    """
    valid_rows = (
        base.select(ACCOUNT, *_INPUT_COLUMNS).dropna().where(F.col("credit_limit") > 0)
    )
    accounts = checkpoint_dataframe(valid_rows.distinct())
    features = _standardize_features(accounts)
    distances = F.array(
        *(
            sum((x - coord) * (x - coord) for x, coord in zip(features, centroid))
            for centroid in _fit_centroids(accounts, features, k, seed)
        )
    )
    nearest_cluster = F.array_position("distances", F.array_min("distances")) - 1
    callers = distinct_accounts(call_record).withColumn("responded", F.lit(True))
    return (
        join_by_account(accounts, summaries=[callers])
        .withColumns({"responded": holds(F.col("responded")), "distances": distances})
        .select(
            ACCOUNT,
            *_INPUT_COLUMNS,
            "responded",
            nearest_cluster.cast("int").alias("cluster_id"),
        )
    )


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Return each cluster's unscaled feature means, size and response rate."""
    return clustered.groupBy("cluster_id").agg(
        *(F.avg(feature).alias(name) for name, feature in _build_features().items()),
        F.count("*").alias("accounts"),
        F.avg(F.col("responded").cast("int")).alias("response_rate"),
    )


def run_account_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group offered accounts into six clusters by limit, utilization and risk, and profile each."""
    clustered = cluster_accounts(*read_tables(spark, data_dir, "base", "call_record"))
    out_dir = resolve_output_dir(spark, out_dir, "model")
    members = StoredTable(spark, f"{out_dir}/cluster_members")
    members.replace(clustered)
    StoredTable(spark, f"{out_dir}/cluster_profiles").replace(
        cluster_profiles(members.read())
    )
    return members.read()
