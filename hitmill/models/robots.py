"""Robot detection from request features, trained on labelled IP addresses."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.functions.clock import timestamp_literal
from hitmill.functions.nulls import all_not_null
from hitmill.models.behaviour import FEATURES, build_client_features
from hitmill.plans.lineage import checkpoint, new_temp_path
from hitmill.sources.tables import read_requests, read_table

_DEFAULT_SCORE = 0.5


def get_latest_labels(ip_labels: DataFrame, test_from: date) -> DataFrame:
    """Return each IP's latest non-null ``label`` and its ``split``: ``train`` or ``test``."""
    latest = F.max(F.struct("reviewed_at", "review_id", "is_robot"))
    split = F.when(
        latest["reviewed_at"] < timestamp_literal(test_from), "train"
    ).otherwise("test")
    labelled = ip_labels.filter(all_not_null("is_robot"))
    return labelled.groupBy("ip").agg(
        split.alias("split"), latest["is_robot"].alias("label")
    )


def robot_classifier(
    requests: DataFrame, ip_labels: DataFrame, test_from: date, model_path: str
) -> DataFrame:
    """Train on labels reviewed before ``test_from``, save the model and score every client.

    ``score`` is the probability that the client is a robot; later labels are returned with it for
    evaluation. A random forest regressor on 0/1 labels estimates that probability and works even
    if only one class is present. With no training labels, the saved model always predicts 0.5.
    """
    clients = checkpoint(
        _build_feature_vectors(requests)
        .join(get_latest_labels(ip_labels, test_from), "ip", "left")
        .fillna({"split": "unlabelled"})
    )
    training = clients.filter(F.col("split") == "train").select(
        "features", F.col("label").cast("double").alias("target")
    )
    if training.isEmpty():
        zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), len(FEATURES))).alias(
            "features"
        )
        training = requests.sparkSession.range(1).select(
            zero_vector, F.lit(_DEFAULT_SCORE).alias("target")
        )
    # Labels may be scarce, so each tree trains on all of them. Trees differ by feature subsampling.
    forest = RandomForestRegressor(
        labelCol="target",
        predictionCol="score",
        numTrees=40,
        minInstancesPerNode=2,
        featureSubsetStrategy="sqrt",
        bootstrap=False,
        seed=0,
    )
    model = forest.fit(training)
    model.save(model_path)
    return model.transform(clients).select("ip", "split", "label", "score")


def score_clients(requests: DataFrame, model_path: str) -> DataFrame:
    """Return the ``score`` of each client in ``requests`` using a saved model."""
    model = RandomForestRegressionModel.load(model_path)
    return model.transform(_build_feature_vectors(requests)).select("ip", "score")


def _build_feature_vectors(requests: DataFrame) -> DataFrame:
    features = array_to_vector(F.array(*FEATURES))
    return build_client_features(requests).select("ip", features.alias("features"))


def query_robot_classifier(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 3, 11)
) -> DataFrame:
    """Return the probability that each client in the requests table is a robot."""
    return robot_classifier(
        read_requests(spark, data_dir),
        read_table(spark, data_dir, "ip_labels"),
        test_from,
        new_temp_path(spark, "robot-model"),
    )
