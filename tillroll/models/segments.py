"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, log1p

from tillroll.operators.customers import customer_activity

MEASURES = ("recency_days", "n_orders", "revenue")


def customer_segments(
    clean: DataFrame, n_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's RFM metrics and ``segment``, using k-means on standardised log features.

    The log transform prevents a few very large customers from forming their own clusters.
    """
    customers = customer_activity(clean)
    if customers.count() < 2:
        return customers.withColumn("segment", lit(0))
    log_features = customers.withColumn(
        "logs", array_to_vector(array(*map(log1p, MEASURES)))
    )
    stages = [
        StandardScaler(inputCol="logs", outputCol="features", withMean=True),
        KMeans(k=n_segments, seed=seed, tol=1e-2, predictionCol="segment"),
    ]
    return (
        Pipeline(stages=stages)
        .fit(log_features)
        .transform(log_features)
        .select("customer_id", *MEASURES, "segment")
    )
