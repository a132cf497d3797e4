"""Customer segmentation using k-means on recency, frequency and monetary (RFM) features."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.amounts import coalesce_default, sum_money
from tallystar.functions.dates import truncate_to_day
from tallystar.operators.frames import from_records
from tallystar.operators.sampling import DEFAULT_SEED
from tallystar.session import run_concurrently
from tallystar.sources.database import Database
from tallystar.sources.scratch import materialize_with_metrics
from tallystar.sources.tables import ORDER_HEADER
from tallystar.sources.warehouse import Warehouse

SEGMENT_MODEL = "customer_segment_model"
FEATURES = ("recency_days", "order_count", "total_sub_total")

# Grid cell width in standard deviations. Customers in a cell become one weighted training point.
_GRID_STEP = 0.02
_POINTS_PER_TASK = 50_000
_RESTARTS = 4


def segment_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    segments: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign every customer with an order to one of `segments` k-means clusters.

    Features are log-transformed and standardised. The saved model has one row per feature, with
    its mean, its standard deviation and each segment's centroid coordinate.
    """
    headers = Database(spark, source).read(ORDER_HEADER)
    last_order_day = F.max(truncate_to_day("order_date"))
    log_cols = {
        name: F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in FEATURES
    }
    customers, stats = materialize_with_metrics(
        headers.groupBy("customer_id")
        .agg(
            last_order_day.alias("last_day"),
            F.count("*").alias("order_count"),
            sum_money("sub_total").alias("total_sub_total"),
        )
        .withColumn(
            "recency_days", F.datediff(headers.agg(last_order_day).scalar(), "last_day")
        )
        .select("customer_id", *FEATURES),
        # Floating-point sums depend on task order, so round them to keep the model deterministic.
        **{f"mean_{name}": F.round(F.avg(col), 9) for name, col in log_cols.items()},
        **{
            f"spread_{name}": F.round(F.stddev_pop(col), 9)
            for name, col in log_cols.items()
        },
    )
    scaled = [
        coalesce_default(
            F.try_divide(col - stats[f"mean_{name}"], F.lit(stats[f"spread_{name}"]))
        )
        for name, col in log_cols.items()
    ]
    centroids = _fit_centroids(customers, scaled, segments, seed)
    model_records = [
        {
            "feature": name,
            "mean": stats[f"mean_{name}"],
            "standard_deviation": stats[f"spread_{name}"],
            "centres": [centroid[index] for centroid in centroids],
        }
        for index, name in enumerate(FEATURES)
    ]
    with Warehouse(spark, target).release() as release:
        schema = "feature string, mean double, standard_deviation double, centres array<double>"
        release.replace(SEGMENT_MODEL, from_records(spark, model_records, schema))
    distances = F.array(
        *[sum((x - c) ** 2 for x, c in zip(scaled, centroid)) for centroid in centroids]
    )
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return customers.withColumn("segment_number", nearest_index.cast("int"))


def _fit_centroids(
    customers: DataFrame, features: list[Column], segments: int, seed: int
) -> list[list[float]]:
    """Return the lowest-cost centroids from several k-means runs over a weighted grid.

    The grid size depends on the spread of the features rather than the number of customers, so
    customers are scanned only once. Partitioning and sorting by cell makes the runs reproducible.
    """
    cell = F.array(
        *[F.round(feature / _GRID_STEP) * _GRID_STEP for feature in features]
    )
    grid, metrics = materialize_with_metrics(
        customers.groupBy(cell.alias("cell")).count(), cells=F.count("*")
    )
    if metrics["cells"] <= segments:
        return sorted(row.cell for row in grid.collect()) or [[0.0] * len(features)]
    points = (
        grid.repartition(math.ceil(metrics["cells"] / _POINTS_PER_TASK), "cell")
        .sortWithinPartitions("cell")
        .select(array_to_vector(F.col("cell")).alias("features"), "count")
    )
    estimators = [
        KMeans(
            k=segments, weightCol="count", seed=seed + restart, maxIter=100, tol=0.002
        )
        for restart in range(_RESTARTS)
    ]
    models = run_concurrently(
        grid.sparkSession, *[partial(est.fit, points) for est in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())
