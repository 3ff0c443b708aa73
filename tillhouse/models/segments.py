"""Buyer segmentation using k-means on recency, frequency and spend (RFM)."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.reports.buyers import buyer_profiles
from tillhouse.sources import files
from tillhouse.sources.stored import REPORT_TIME
from tillhouse.sources.tables import materialize_table


def buyer_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clusters: int = 5,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Return buyer profiles with their `cluster`, and write the `scaling` and `means` tables."""
    path = output or files.new_temp_path(spark, "buyer_clusters")
    buyers = files.materialize(buyer_profiles(spark, data_dir, as_of))
    features = {
        "recency": F.col("recency_days").cast("double"),
        "frequency": F.log1p("order_ct"),
        "spend": F.log1p(F.greatest("amount", F.lit(0))),
    }
    feature_stats = [
        F.struct(
            F.avg(value).alias("mean"), F.stddev_pop(value).alias("deviation")
        ).alias(name)
        for name, value in features.items()
    ]
    scaling = materialize_table(
        buyers.agg(F.count("*").alias("buyer_ct"), *feature_stats), f"{path}/scaling"
    ).first()
    if not scaling.buyer_ct:
        return buyers.withColumn("cluster", F.lit(0))

    standardised = {
        name: (value - scaling[name].mean) / (scaling[name].deviation or 1.0)
        for name, value in features.items()
    }
    training_df = buyers.withColumns(standardised).withColumn(
        "features", array_to_vector(F.array(*features))
    )
    model = KMeans(
        k=clusters, seed=1, maxIter=40, tol=5e-3, predictionCol="cluster"
    ).fit(training_df)
    clustered = model.transform(training_df)
    means = [F.avg(name).alias(name) for name in features]
    materialize_table(
        clustered.groupBy("cluster").agg(F.count("*").alias("buyer_ct"), *means),
        f"{path}/means",
    )
    return clustered.select(*buyers.columns, "cluster")
