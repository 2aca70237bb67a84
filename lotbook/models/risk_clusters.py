"""K-means clustering of symbols by risk profile."""

from functools import partial
from math import ceil

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lotbook.functions.numbers import EPSILON, coalesce_zero
from lotbook.session import run_concurrently
from lotbook.sources.scratch import materialize, persisted

FEATURES = ["mean_move", "correlation"]
# k-means can converge to a poor local optimum, so keep the best of several seeded initializations.
NUM_INITIALIZATIONS = 3
_SYMBOLS_PER_TASK = 250_000


def _standardize(name: str, moments: Row) -> Column:
    if moments["spread"] < EPSILON:
        return F.lit(0.0)
    # Round to nine decimals to remove floating-point noise in the moments caused by summation order.
    return F.round((F.col(name) - moments["mean"]) / moments["spread"], 9)


def _fit_best_model(features: DataFrame, n_clusters: int) -> KMeansModel:
    estimators = [
        KMeans(k=n_clusters, seed=seed, maxIter=100, tol=1e-3)
        for seed in range(NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(
        features.sparkSession,
        [partial(estimator.fit, features) for estimator in estimators],
    )
    return min(models, key=lambda model: round(model.summary.trainingCost, 6))


def assign_risk_clusters(risk_metrics: DataFrame, n_clusters: int) -> DataFrame:
    """Cluster symbols by the size of their price moves and their correlation with the benchmark.

    Labels are ordered by the centroid's mean move, so 0 is the least volatile cluster.
    """
    symbols = materialize(
        risk_metrics.select(
            "symbol", "mean_move", coalesce_zero("correlation").alias("correlation")
        )
    )
    moment_exprs = [
        F.struct(F.avg(name).alias("mean"), F.stddev_pop(name).alias("spread"))
        for name in FEATURES
    ]
    n_symbols, *moments = symbols.agg(F.count("*"), *moment_exprs).first()
    if n_symbols < 2:
        return symbols.withColumn("cluster", F.lit(0))

    features = symbols.withColumn(
        "features", array_to_vector(F.array(*map(_standardize, FEATURES, moments)))
    )
    # Seeded initialization is reproducible only with deterministic partitioning and row order.
    training_data = features.repartition(
        ceil(n_symbols / _SYMBOLS_PER_TASK), "symbol"
    ).sortWithinPartitions("symbol")
    with persisted(training_data):
        model = _fit_best_model(training_data, n_clusters)

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    labels = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features).select(
        *symbols.columns, labels[F.col("prediction")].alias("cluster")
    )
