"""Late shipment prediction using logistic regression on features available at order time."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.amounts import coalesce_default
from tallystar.functions.dates import truncate_to_day
from tallystar.models import DEFAULT_CUTOFF
from tallystar.operators.frames import union_all
from tallystar.sources.database import Database
from tallystar.sources.scratch import materialize
from tallystar.sources.tables import ORDER_DETAIL, ORDER_HEADER
from tallystar.sources.warehouse import Warehouse

LATENESS_MODEL = "late_shipment_model"
LATENESS_SCORES = "late_shipment_scores"
LATENESS_QUALITY = "late_shipment_quality"

_CATEGORICAL_FEATURES = [
    "ship_method_id",
    "territory_id",
    "online_order_flag",
    "order_month",
]
_NUMERIC_FEATURES = ["days_allowed", "log_lines", "log_amount"]


def predict_late_shipment(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on orders shipped before `cutoff` and score orders placed on or after it.

    Scoring uses the saved model, and evaluation metrics are written alongside it.
    """
    orders = materialize(_orders_with_features(Database(spark, source)))
    is_holdout = truncate_to_day("order_date") >= cutoff
    train_df = orders.filter(~is_holdout & (truncate_to_day("ship_date") < cutoff))
    # Laplace smoothing: one featureless row per class keeps the fit defined for any training set.
    pseudo_rows = spark.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label")
    )
    # Feature hashing needs no vocabulary, so null and unseen categories contribute nothing.
    hasher = FeatureHasher(
        inputCols=_CATEGORICAL_FEATURES + _NUMERIC_FEATURES,
        categoricalCols=_CATEGORICAL_FEATURES,
        outputCol="features",
        numFeatures=4096,
    )
    pipeline = Pipeline(
        stages=[hasher, LogisticRegression(regParam=0.003, maxIter=30, tol=1e-4)]
    )

    with Warehouse(spark, target).release() as release:
        model = pipeline.fit(union_all([train_df, pseudo_rows]))
        saved_model = PipelineModel.load(
            release.replace_files(LATENESS_MODEL, model.save)
        )
        scores = saved_model.transform(orders.filter(is_holdout)).select(
            "sales_order_id",
            F.col("label").cast("boolean").alias("is_late"),
            vector_to_array(F.col("probability"))[1].alias("late_probability"),
        )
        release.replace(LATENESS_SCORES, scores)
        release.replace(
            LATENESS_QUALITY, _evaluate_model(release.read(LATENESS_SCORES))
        )
    return release.read(LATENESS_SCORES)


def _orders_with_features(database: Database) -> DataFrame:
    line_counts = database.read(ORDER_DETAIL).groupBy("sales_order_id").count()
    days_allowed = F.datediff(
        truncate_to_day("due_date"), truncate_to_day("order_date")
    )
    return (
        database.read(ORDER_HEADER)
        .join(line_counts, "sales_order_id", "left")
        .withColumns(
            {
                "label": (F.col("ship_date") > F.col("due_date")).cast("double"),
                "order_month": F.month("order_date"),
                "days_allowed": F.asinh(days_allowed),
                "log_lines": F.log1p(coalesce_default("count")),
                "log_amount": F.log1p(F.abs("sub_total")),
            }
        )
        .select(
            "sales_order_id",
            "order_date",
            "ship_date",
            "label",
            *_CATEGORICAL_FEATURES,
            *_NUMERIC_FEATURES
        )
    )


def _evaluate_model(scores: DataFrame) -> DataFrame:
    labelled = scores.dropna().withColumn("label", F.col("is_late").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="late_probability").evaluate(
        labelled
    )
    return labelled.agg(
        F.count("*").alias("labelled_orders"),
        F.when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
        F.avg("label").alias("late_share"),
        F.avg("late_probability").alias("mean_probability"),
    )
