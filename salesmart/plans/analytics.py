"""Analytical jobs: sketches, co-author circles, customer segments, forecasts and a
ship-time model.

Sketches use Spark's built-in aggregates (HyperLogLog++ for distinct counts,
the Greenwald-Khanna summary for percentiles), which merge map-side partial
states, so a territory holding a third of all orders costs one partial state
per task. Models are Spark ML estimators fitted on DataFrames, so training
data stays distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import days_crossed
from salesmart.functions.money import line_value
from salesmart.functions.text import full_name
from salesmart.operators.graph import connected_components
from salesmart.plans.reports import authorships
from salesmart.session import checkpoint_root

# ---- sketches --------------------------------------------------------------


def approx_distinct_customers_by_territory(current_orders: DataFrame,
                                           relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct customers per territory (a null territory is its own row)."""
    return (current_orders.where(F.col("customer_id").isNotNull())
            .groupBy("territory_name")
            .agg(F.approx_count_distinct("customer_id", rsd=relative_error)
                 .cast("double").alias("approx_customers")))


def approx_order_value_percentiles(current_orders: DataFrame,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of total_due (rank error 1/accuracy)."""
    q = F.percentile_approx(F.col("total_due").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return current_orders.agg(q.alias("q")).select(
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_top_products_by_units(distinct_lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products carrying at least ``share`` of all units.

    Units per product are summed with map-side partial aggregation, which is
    both exact and cheaper than a sketch here: the shuffle carries one partial
    row per product and task, however skewed the products are. The grand total
    is a scalar subquery over those per-product sums.
    """
    per_product = distinct_lines.groupBy("product_id").agg(F.sum("order_qty").alias("units"))
    total = per_product.agg(F.sum("units")).scalar()
    return (per_product.where(F.col("units") >= F.lit(share) * total)
            .select("product_id", F.col("units").cast("double").alias("approx_units")))


# ---- co-author circles -------------------------------------------------------


def author_collaboration_groups(titles: DataFrame) -> DataFrame:
    """Every author with the smallest author id of its co-authorship component."""
    edges = authorships(titles).select("author_id", "title_id")
    return connected_components(edges, "author_id", "title_id").select(
        "author_id", F.col("component").alias("group_id"))


# ---- customer segments -------------------------------------------------------

SEGMENT_FEATURES = ["recency_days", "frequency", "monetary"]


def customer_rfm(current_orders: DataFrame, distinct_lines: DataFrame, people: DataFrame,
                 as_of=None) -> DataFrame:
    """Recency (days since the last order), frequency (current orders) and value
    (discounted line value) per customer that matches a person.

    ``as_of`` defaults to the day after the latest order date in the data.
    """
    value = distinct_lines.groupBy("order_id").agg(F.sum(line_value()).alias("value"))
    orders = current_orders.where(F.col("customer_id").isNotNull()) \
        .select("order_id", "customer_id", "order_date").join(value, "order_id", "left")
    if as_of is None:
        reference = orders.agg(F.max(F.to_date("order_date")) + F.lit(1)).scalar()
    else:
        reference = F.lit(as_of).cast("date")
    per_customer = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"), F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("double").alias("monetary"))
    buyers = people.select(F.col("person_id").alias("customer_id"),
                           full_name("first_name", "last_name").alias("customer_name"))
    return (per_customer.join(buyers, "customer_id")
            .select("customer_id", "customer_name",
                    days_crossed("last_order", reference).cast("double").alias("recency_days"),
                    F.col("frequency").cast("double").alias("frequency"), "monetary"))


def customer_segments(rfm: DataFrame, k: int = 4, seed: int = 7,
                      max_rounds: int = 300) -> DataFrame:
    """Cluster customers on log-scaled, standardised recency, frequency and value.

    The features are checkpointed once, since scaling, clustering and
    assignment each pass over them.

    Clustering runs until the centres settle, or raises an error after ``max_rounds``.
    Segments are renumbered 0..k-1 by descending mean value of their members,
    so segment 0 is always the most valuable one. No customers have no segments.
    """
    checkpoint_root(rfm.sparkSession)
    logged = rfm.select("*", *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"_log_{c}")
                               for c in SEGMENT_FEATURES]).checkpoint()
    if logged.isEmpty():
        return rfm.select("customer_id", "customer_name", *SEGMENT_FEATURES,
                          F.lit(None).cast("int").alias("segment"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_log_{c}" for c in SEGMENT_FEATURES], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed,
               maxIter=max_rounds),
    ])
    fitted = pipeline.fit(logged)
    if fitted.stages[-1].summary.numIter >= max_rounds:
        raise RuntimeError(f"customer segments did not settle within {max_rounds} rounds")
    clustered = fitted.transform(logged)
    ranks = (clustered.groupBy("_cluster").agg(F.avg("monetary").alias("_mean_value"))
             .withColumn("segment", F.row_number().over(Window.orderBy(F.desc("_mean_value"),
                                                                       "_cluster")) - 1))
    return (clustered.join(F.broadcast(ranks), "_cluster")
            .select("customer_id", "customer_name", *SEGMENT_FEATURES,
                    F.col("segment").cast("int").alias("segment")))


# ---- monthly forecast ----------------------------------------------------------


def monthly_category_units(current_orders: DataFrame, distinct_lines: DataFrame,
                           products: DataFrame, product_classes: DataFrame) -> DataFrame:
    """Units sold per category and order month, with months without sales as zero."""
    categories = products.join(product_classes.select("subcategory_id", "category_name"),
                               "subcategory_id").select("product_id", "category_name")
    months = current_orders.select("order_id", F.trunc("order_date", "month").cast("date")
                                   .alias("month"))
    per_product = (distinct_lines.join(months, "order_id")
                   .groupBy("product_id", "month").agg(F.sum("order_qty").alias("units")))
    sold = (per_product.join(categories, "product_id")
            .groupBy("category_name", "month").agg(F.sum("units").alias("units")))
    first, last = sold.agg(F.min("month")).scalar(), sold.agg(F.max("month")).scalar()
    grid = sold.select("category_name").distinct().select(
        "category_name", F.explode(F.sequence(first, last, F.expr("interval 1 month")))
        .alias("month"))
    return (grid.join(sold, ["category_name", "month"], "left")
            .select("category_name", "month",
                    F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units")))


def forecast_monthly_units(history: DataFrame, horizon: int = 3,
                           window_months: int | None = None) -> DataFrame:
    """Forecast the next ``horizon`` months per category with a least-squares linear
    trend fitted on the whole history, or on its last ``window_months`` months.

    The fit uses the built-in regression aggregates, one group per category.
    Forecasts below zero are clipped to zero.
    """
    last = history.agg(F.max("month")).scalar()
    recent = (history.withColumn("last_month", last)
              .withColumn("t", F.months_between("month", "last_month").cast("int"))
              .where(F.lit(True) if window_months is None else F.col("t") > -window_months))
    fits = recent.groupBy("category_name").agg(
        F.regr_slope(F.col("units").cast("double"), F.col("t").cast("double")).alias("slope"),
        F.regr_intercept(F.col("units").cast("double"), F.col("t").cast("double"))
        .alias("intercept"),
        F.avg(F.col("units").cast("double")).alias("mean_units"),
        F.first("last_month").alias("last_month"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    ahead = fits.select("*", steps)
    predicted = F.coalesce(F.col("intercept") + F.col("slope") * F.col("step"),
                           F.col("mean_units"))
    return ahead.select(
        "category_name", F.add_months("last_month", F.col("step")).alias("month"),
        F.col("step").cast("int").alias("months_ahead"),
        F.greatest(predicted, F.lit(0.0)).alias("forecast_units"),
        F.col("slope").alias("trend_per_month"))


# ---- ship-time model -------------------------------------------------------------

SHIP_FEATURES_NUMERIC = ["lines", "units", "subtotal", "freight", "order_month",
                         "order_weekday"]
SHIP_FEATURES_CATEGORICAL = ["ship_method_id", "territory_id"]


def ship_day_examples(current_orders: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """One row per current order: features and ship days, null until it ships.

    ``held_out`` marks the fifth of the shipped orders, drawn by a hash of the order id,
    that only measures the error.
    """
    per_order = distinct_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("order_qty").alias("units"))
    return (current_orders.join(per_order, "order_id", "left").select(
        "order_id",
        days_crossed("order_date", "ship_date").cast("double").alias("ship_days"),
        F.coalesce("lines", F.lit(0)).cast("double").alias("lines"),
        F.coalesce("units", F.lit(0)).cast("double").alias("units"),
        F.col("subtotal").cast("double").alias("subtotal"),
        F.col("freight").cast("double").alias("freight"),
        F.month("order_date").cast("double").alias("order_month"),
        F.dayofweek("order_date").cast("double").alias("order_weekday"),
        F.coalesce("ship_method_id", F.lit(0)).cast("double").alias("ship_method_id"),
        F.coalesce("territory_id", F.lit(0)).cast("double").alias("territory_id"),
        (F.col("ship_date").isNotNull() & (F.pmod(F.xxhash64("order_id"), F.lit(10)) < 2))
        .alias("held_out")))


def predict_ship_days(examples: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Fit a ridge regression on shipped orders and predict every order, waiting ones too.

    Carrier and territory are one-hot encoded; the normal-equation solver
    needs a single distributed pass over the training rows.

    Returns order_id, ship_days (null until the order ships), held_out,
    predicted_ship_days and baseline_ship_days (the training mean). The model
    never sees the held-out orders, so they show its accuracy against the
    constant baseline. Until an order has shipped, predictions are null.
    """
    checkpoint_root(examples.sparkSession)
    examples = examples.checkpoint()
    train = examples.where(F.col("ship_days").isNotNull() & ~F.col("held_out"))
    if train.isEmpty():
        unknown = F.lit(None).cast("double")
        return examples.select("order_id", "ship_days", "held_out", unknown.alias("predicted_ship_days"),
                               unknown.alias("baseline_ship_days"))
    encoded = [f"_{c}_vec" for c in SHIP_FEATURES_CATEGORICAL]
    pipeline = Pipeline(stages=[
        OneHotEncoder(inputCols=SHIP_FEATURES_CATEGORICAL, outputCols=encoded,
                      handleInvalid="keep"),
        VectorAssembler(inputCols=SHIP_FEATURES_NUMERIC + encoded, outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="ship_days",
                         predictionCol="predicted_ship_days", regParam=reg_param,
                         elasticNetParam=0.0, solver="normal", standardization=True),
    ])
    model = pipeline.fit(train)
    baseline = train.agg(F.avg("ship_days")).scalar()
    return model.transform(examples).select("order_id", "ship_days", "held_out",
                                            "predicted_ship_days",
                                            baseline.alias("baseline_ship_days"))


def prediction_error(predictions: DataFrame, column: str = "predicted_ship_days") -> float:
    """Mean absolute error of a prediction column against ship_days on held-out orders."""
    return RegressionEvaluator(labelCol="ship_days", predictionCol=column,
                               metricName="mae").evaluate(predictions.where("held_out"))


# ---- products bought together ------------------------------------------------------


def product_association_rules(lines: DataFrame, support_permille: int = 5,
                              confidence: float = 0.1) -> DataFrame:
    """Rules "who buys these products also buys that one", from the baskets of all orders.

    A rule's products share at least ``support_permille`` thousandths of all baskets, and
    at least ``confidence`` of the baskets with its antecedent hold its consequent too.
    """
    checkpoint_root(lines.sparkSession)
    baskets = (lines.where(F.col("order_qty") > 0).groupBy("order_id")
               .agg(F.collect_set("product_id").alias("items")).select("items").checkpoint())
    total = baskets.count()
    # The bound on whole baskets; half a basket less keeps rounding out of the comparison.
    least = max(-(-total * support_permille // 1000), 1)
    mined = FPGrowth(minSupport=(least - 0.5) / max(total, 1), minConfidence=confidence).fit(baskets)
    return mined.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * total).cast("long").alias("orders"), "confidence", "lift")
