"""Segment customers by invoice count, mean invoice amount and share of open invoices."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    log,
    log1p,
    stddev_pop,
)

from ledgerspark.functions.invoices import is_open
from ledgerspark.sources.scratch import materialize

SEGMENTS = 4
# A standard deviation below this is rounding noise, so the feature is treated as constant.
_MIN_SPREAD = 1e-12


def customer_segments(
    receivables: DataFrame, num_segments: int = SEGMENTS
) -> DataFrame:
    """Assign each named customer a ``segment`` using k-means on standardized features.

    Segments are numbered from 1 in ascending order of open-invoice share.
    """
    customers = materialize(
        receivables.filter(isnotnull("customer_name"))
        .groupBy("customer_name")
        .agg(
            count("*").alias("invoice_count"),
            (F.sum(F.abs("amount_due")).cast("double") / count("*")).alias(
                "mean_amount"
            ),
            (count_if(is_open()) / count("*")).alias("open_share"),
        )
    )
    features = [log("invoice_count"), log1p("mean_amount"), F.col("open_share")]
    moments = customers.agg(
        *[array(avg(col), stddev_pop(col)) for col in features]
    ).first()
    if moments[0][0] is None:
        return customers.withColumn("segment", lit(1))

    scaled = [
        (feature - mean) / stddev if stddev > _MIN_SPREAD else lit(0.0)
        for feature, (mean, stddev) in zip(features, moments, strict=True)
    ]
    training_data = customers.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=num_segments, seed=1, maxIter=50, tol=0.01).fit(training_data)
    centroids = [tuple(reversed(centroid)) for centroid in model.clusterCenters()]
    segment_ids = [sorted(centroids).index(centroid) + 1 for centroid in centroids]
    segment = get(lit(segment_ids), "prediction")
    return model.transform(training_data).select(
        *customers.columns, segment.alias("segment")
    )
