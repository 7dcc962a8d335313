"""How likely each buyer is to order again soon, learned from past orders."""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.plans.facts import deal_by_order, stored_lines, tables_by_order, with_line_money
from atelier.session import checkpoint_root, materialize

FEATURES = ["log_orders", "log_orders_90", "log_orders_365", "log_days_since_last", "log_days_since_first", "log_net"]


def order_nets(lines: DataFrame, count: int = 0) -> DataFrame:
    """Net per sale_id; ``count`` says how many lines there are, so that enough tasks share them."""
    return with_line_money(deal_by_order(lines, count)).groupBy("sale_id").agg(F.sum("net").alias("net"))


def buyer_features(purchases: DataFrame, lines: DataFrame, before: date) -> DataFrame:
    """One row per buyer with an order dated before ``before``: orders and the model's FEATURES.

    Orders of later days, and those without buyer or date, take no part. A repeated order counts once.
    ``lines`` may be given as their ``order_nets``, which then are not summed again for another day.
    """
    past = purchases.where(F.col("customer_id").isNotNull() & (F.col("sale_date") < F.lit(before)))
    per_order = past.groupBy("customer_id", "sale_id").agg(F.max("sale_date").alias("day"))
    nets = lines if "net" in lines.columns else order_nets(lines)
    age = F.date_diff(F.lit(before), "day")
    per_buyer = (
        per_order.join(nets, "sale_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(age <= 90).alias("orders_90"),
            F.count_if(age <= 365).alias("orders_365"),
            F.min(age).alias("days_since_last"),
            F.max(age).alias("days_since_first"),
            F.greatest(F.coalesce(F.sum("net").cast("double"), F.lit(0.0)), F.lit(0.0)).alias("net"),
        )
    )
    return per_buyer.select("customer_id", "orders", *[F.log1p(c.removeprefix("log_")).alias(c) for c in FEATURES])


def with_ordered(buyers: DataFrame, purchases: DataFrame, start: date, days: int) -> DataFrame:
    """Add ``ordered``: whether the buyer has an order in the ``days`` days from ``start`` on."""
    day = F.col("sale_date")
    came_back = purchases.where((day >= F.lit(start)) & (day < F.lit(start + timedelta(days=days))))
    found = came_back.select("customer_id").distinct().withColumn("ordered", F.lit(True))
    return buyers.join(found, "customer_id", "left").withColumn("ordered", F.coalesce("ordered", F.lit(False)))


def fit_repurchase(purchases: DataFrame, lines: DataFrame, as_of: date, days: int = 90) -> PipelineModel | None:
    """Logistic regression of who ordered in the ``days`` days before ``as_of``, given all earlier orders.

    Returns None if no order is that old.
    """
    start = as_of - timedelta(days=days)
    past = with_ordered(buyer_features(purchases, lines, start), purchases, start, days)
    past = materialize(past.withColumn("label", F.col("ordered").cast("double")), "repurchase")
    if past.isEmpty():
        return None
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression()]).fit(past)


def repurchase_prediction(
    purchases: DataFrame, lines: DataFrame, model: PipelineModel | None, as_of: date, days: int = 90
) -> DataFrame:
    """Per buyer before ``as_of``: the chance of an order within ``days`` days, whether it came, and past orders.

    Without a model every chance is 0.5.
    """
    buyers = with_ordered(buyer_features(purchases, lines, as_of), purchases, as_of, days)
    if model is None:
        scored = buyers.withColumn("chance", F.lit(0.5))
    else:
        scored = model.transform(buyers).withColumn("chance", vector_to_array("probability")[1])
    return scored.select("customer_id", F.col("chance").alias("probability"), "ordered", "orders")


def ranking_quality(scored: DataFrame) -> DataFrame:
    """How well the predicted chance, and the plain order count, rank buyers who came back above others.

    One row per ranking: the share of pairs in the right order, ties counting half.
    """
    rows = []
    for name in ("probability", "orders"):
        ranked = scored.select(F.col(name).cast("double").alias("score"), F.col("ordered").cast("double").alias("label"))
        rows.append((name, BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(ranked)))
    return scored.sparkSession.createDataFrame(rows, "ranking string, right_pairs double")


def repurchase_prediction_job(spark: SparkSession, root: str, as_of: date = date(2025, 10, 1), days: int = 90) -> DataFrame:
    """Fit, save the model and its ranking quality in a new folder under the checkpoint root, and predict."""
    t = tables_by_order(spark, root)
    nets = materialize(order_nets(t.lines, stored_lines(spark, root)), "repurchase")
    folder = f"{checkpoint_root(spark)}/atelier/repurchase/{uuid.uuid4().hex}"
    model = fit_repurchase(t.purchases, nets, as_of, days)
    if model is not None:
        model.save(f"{folder}/model")
    scored = materialize(repurchase_prediction(t.purchases, nets, model, as_of, days), "repurchase")
    ranking_quality(scored).write.parquet(f"{folder}/ranking_quality")
    return scored.select("customer_id", "probability", "ordered")
