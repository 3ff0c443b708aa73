"""Logistic regression propensity models for impression clicks and order payments."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import times
from tillhouse.functions.numbers import coalesce_zero
from tillhouse.operators import orders, sessions
from tillhouse.sources import files
from tillhouse.sources.stored import SCORING_DAY, load, load_orders_with_event_time
from tillhouse.sources.tables import materialize_table

NUM_FEATURES = 2**14
# L2 regularization strength, roughly the number of pseudo-observations of each weight being 0.
PRIOR_STRENGTH = 5.0
# Each SKU's click rate is smoothed with this many pseudo-impressions at the shop-wide rate.
PRIOR_IMPRESSIONS = 50
CLICK_RATE_FOLDS = 5


def _hash_features(rows: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Hash features into a vector: strings become indicators, numbers are kept, nulls are skipped."""
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=NUM_FEATURES
    )
    return hasher.transform(rows)


def train(
    examples: DataFrame, label_col: str, features: Mapping[str, Column], path: str
) -> None:
    """Fit a logistic regression on a boolean label and save it to `path`, which must not exist.

    Examples with the same label and features are first aggregated into one weighted row, so the
    optimizer iterates over distinct combinations only. One featureless example per class keeps the
    fit well defined when the training data is empty or has a single class.
    """
    columns = [value.alias(name) for name, value in features.items()]
    aggregated = examples.groupBy(
        F.col(label_col).cast("long").alias("label"), *columns
    ).count()
    prior = examples.sparkSession.range(2, numPartitions=1).select("id", F.lit(1))
    weighted = files.materialize(
        aggregated.unionByName(prior.toDF("label", "count"), allowMissingColumns=True)
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_STRENGTH / weighted.agg(F.sum("count")).first()[0],
        standardization=False,
        maxIter=30,
        tol=1e-5,
    )
    regression.fit(_hash_features(weighted, list(features))).save(path)


def score(rows: DataFrame, features: Mapping[str, Column], path: str) -> DataFrame:
    """Add the positive-class `probability` predicted by the model saved at `path`."""
    hashed = _hash_features(rows.withColumns(dict(features)), list(features))
    scored = LogisticRegressionModel.load(path).transform(hashed)
    return scored.select(
        *rows.columns, vector_to_array("probability")[1].alias("probability")
    )


def _compute_sku_lifts(history: DataFrame) -> DataFrame:
    """Compute each SKU's `lift`, the log ratio of its smoothed click rate to the shop-wide rate.

    Lifts are computed out of fold to avoid target leakage. Fold number `CLICK_RATE_FOLDS` has no
    training impressions, so its lift uses the full history.
    """
    counts = history.groupBy("sku_id", "fold").agg(
        F.count("*").alias("shown"), F.count_if("clicked").alias("clicks")
    )
    counts = files.materialize(counts)
    total_clicks, total_impressions = counts.agg(
        F.sum("clicks"), F.sum("shown")
    ).first()
    global_rate = ((total_clicks or 0) + 1) / ((total_impressions or 0) + 2)

    def sum_out_of_fold(col_name: str) -> Column:
        return coalesce_zero(
            F.sum(F.when(F.col("fold") != F.col("left_out"), F.col(col_name)))
        )

    smoothed_clicks = sum_out_of_fold("clicks") + PRIOR_IMPRESSIONS * global_rate
    smoothed_rate = smoothed_clicks / (sum_out_of_fold("shown") + PRIOR_IMPRESSIONS)
    return (
        counts.withColumn(
            "left_out", F.explode(F.sequence(F.lit(0), F.lit(CLICK_RATE_FOLDS)))
        )
        .groupBy("sku_id", "left_out")
        .agg(F.log(smoothed_rate / global_rate).alias("lift"))
        .withColumnRenamed("left_out", "fold")
    )


def click_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    from_day: date = SCORING_DAY,
) -> DataFrame:
    """Train a click model on impressions before `from_day` and score those from that day onward.

    The saved model consists of a logistic regression and a table of click-rate lifts per SKU.
    """
    path = output or files.new_temp_path(spark, "click_model")
    position = F.coalesce("display_order", "slot")
    features = {
        "on_page": F.col("page_id"),
        "shown_as": F.col("display_type"),
        "position": position.cast("string"),
        "depth": F.log1p(F.abs(position.cast("double"))),
        "sku_lift": F.round("lift", 1),
    }
    output_cols = ["seq", "slot", "sku_id", "clicked"]
    cutoff_ms = times.start_of_day_ms(from_day)
    fold = F.when(
        F.col("ts") < cutoff_ms, F.pmod(F.hash("seq"), F.lit(CLICK_RATE_FOLDS))
    ).otherwise(CLICK_RATE_FOLDS)
    impressions = sessions.mark_clicked(load(spark, data_dir, "page_log")).withColumn(
        "fold", fold
    )
    impressions = files.materialize(
        impressions.select(
            *output_cols, "fold", "ts", "page_id", "display_type", "display_order"
        )
    )
    # Exclude the last attribution window, whose labels depend on events after the cutoff.
    history = impressions.where(
        F.col("ts") < cutoff_ms - sessions.CLICK_ATTRIBUTION_WINDOW_MS
    )
    lifts = materialize_table(_compute_sku_lifts(history), f"{path}/sku_lifts")
    train(
        history.join(lifts, ["sku_id", "fold"]),
        "clicked",
        features,
        f"{path}/regression",
    )
    scoring_df = impressions.where(F.col("ts") >= cutoff_ms).join(
        lifts, ["sku_id", "fold"], "left"
    )
    return score(scoring_df, features, f"{path}/regression").select(
        *output_cols, "probability"
    )


def payment_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    from_day: date = SCORING_DAY,
) -> DataFrame:
    """Predict payment within 45 minutes: train on orders before `from_day` and score the rest."""
    path = output or files.new_temp_path(spark, "payment_model")
    features = {
        "status": F.col("order_status"),
        "log_amount": F.round(F.log1p(F.greatest("total_amount", F.lit(0))), 1),
        "amount_unknown": F.col("total_amount").isNull(),
        "has_coupon": coalesce_zero("coupon_reduce_amount") > 0,
        "has_promotion": coalesce_zero("activity_reduce_amount") > 0,
        "has_freight": coalesce_zero("feight_fee") > 0,
    }
    amount_cols = (
        "total_amount",
        "coupon_reduce_amount",
        "activity_reduce_amount",
        "feight_fee",
    )
    orders_df = load_orders_with_event_time(
        spark, data_dir, "order_status", *amount_cols
    )
    payments = orders.filter_valid_timestamps(
        load(spark, data_dir, "payment_info")
    ).select("order_id", "ts")
    on_time_payments = orders.interval_join(
        orders_df, payments.distinct(), "order_id", orders.PAYMENT_LAG_SECONDS
    )
    paid_orders = on_time_payments.select(
        "many.order_id", F.lit(True).alias("paid")
    ).distinct()
    orders_df = files.materialize(
        orders_df.join(paid_orders, "order_id", "left").fillna({"paid": False})
    )
    cutoff_ms = times.start_of_day_ms(from_day)
    train(orders_df.where(F.col("ts") < cutoff_ms), "paid", features, path)
    scored = score(orders_df.where(F.col("ts") >= cutoff_ms), features, path)
    return scored.select("order_id", "paid", "probability")
