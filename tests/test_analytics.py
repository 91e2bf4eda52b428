"""Sketch error bounds against exact answers, forecasts against least squares, and
held-out accuracy of the ship-time model."""

import numpy as np
from pyspark.sql import functions as F

from salesmart.plans import analytics, inputs
from salesmart.sources import read_source
from tests.builders import table, ts


def current(spark, d):
    return inputs.current_orders(read_source(spark, d, "order_headers"))


def lines(spark, d):
    return inputs.distinct_lines(read_source(spark, d, "order_lines"))


def test_distinct_customer_estimates_within_five_percent(spark, sf_dir):
    orders = current(spark, sf_dir)
    approx = {r.territory_name: r.approx_customers for r in
              analytics.approx_distinct_customers_by_territory(orders).collect()}
    exact = {r.territory_name: r.n for r in orders.where(F.col("customer_id").isNotNull())
             .groupBy("territory_name").agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for t, n in exact.items():
        assert abs(approx[t] - n) <= 0.05 * n, t


def test_percentiles_within_rank_error(spark, sf_dir):
    orders = current(spark, sf_dir)
    values = np.sort(np.array([float(r.total_due) for r in orders.select("total_due").collect()]))
    row = analytics.approx_order_value_percentiles(orders).collect()[0]
    for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        share = np.searchsorted(values, v, side="right") / len(values)
        assert abs(share - p) <= 0.01 and values[0] <= v <= values[-1]


def test_top_products_cover_the_threshold(spark, sf_dir):
    distinct = lines(spark, sf_dir)
    got = {r.product_id: r.approx_units for r in
           analytics.approx_top_products_by_units(distinct).collect()}
    per = {r.product_id: r.u for r in distinct.groupBy("product_id")
           .agg(F.sum("order_qty").alias("u")).collect()}
    total = sum(per.values())
    for pid, units in per.items():
        if units >= 0.011 * total:
            assert pid in got and abs(got[pid] - units) <= 0.001 * total
        if units < 0.009 * total:
            assert pid not in got


def test_forecast_matches_least_squares(spark, small_dir):
    r = lambda n: read_source(spark, small_dir, n)
    history = analytics.monthly_category_units(current(spark, small_dir), lines(spark, small_dir),
                                               r("products"), r("product_classes"))
    forecast = analytics.forecast_monthly_units(history, horizon=2, window_months=12).collect()
    series = {}
    for row in history.orderBy("month").collect():
        series.setdefault(row.category_name, []).append(row.units)
    months = {len(v) for v in series.values()}
    assert len(months) == 1  # every category has every month, gaps filled with zero
    for row in forecast:
        y = np.array(series[row.category_name][-12:], dtype=float)
        t = np.arange(-len(y) + 1, 1, dtype=float)
        slope, intercept = np.polyfit(t, y, 1)
        expected = max(intercept + slope * row.months_ahead, 0.0)
        assert abs(row.forecast_units - expected) < 1e-6 * max(1.0, abs(expected))


def test_segments_cover_every_customer_once(spark, small_dir):
    rfm = analytics.customer_rfm(current(spark, small_dir), lines(spark, small_dir),
                                 read_source(spark, small_dir, "people"))
    segments = analytics.customer_segments(rfm, k=3)
    assert segments.count() == rfm.count() == segments.select("customer_id").distinct().count()
    means = {r.segment: r.v for r in segments.groupBy("segment")
             .agg(F.avg("monetary").alias("v")).collect()}
    assert set(means) <= {0, 1, 2}
    assert means[0] == max(means.values())


def test_ship_day_model_is_no_worse_than_the_mean_on_held_out_orders(spark, sf_dir):
    examples = analytics.ship_day_examples(current(spark, sf_dir), lines(spark, sf_dir))
    predictions = analytics.predict_ship_days(examples)
    held_out = examples.where("held_out").count()
    assert predictions.where("held_out").count() == held_out > 0
    model = analytics.prediction_error(predictions)
    baseline = analytics.prediction_error(predictions, "baseline_ship_days")
    assert model <= baseline * 1.02


def test_every_current_order_gets_ship_days_predicted(spark, small_dir):
    orders = current(spark, small_dir)
    predictions = analytics.predict_ship_days(
        analytics.ship_day_examples(orders, lines(spark, small_dir))).collect()
    waiting = {r.order_id for r in orders.where("ship_date is null").collect()}
    assert len(predictions) == orders.count() and waiting
    assert {r.order_id for r in predictions if r.ship_days is None} == waiting
    assert all(r.predicted_ship_days is not None for r in predictions)
    assert not any(r.held_out for r in predictions if r.ship_days is None)


def test_models_take_tables_without_rows(spark):
    no_customers = spark.createDataFrame([], "customer_id long, customer_name string, recency_days double, "
                                             "frequency double, monetary double")
    assert analytics.customer_segments(no_customers).collect() == []
    orders = table(spark, "order_headers", [dict(order_id=1, order_date=ts(2012, 1, 1))])
    examples = analytics.ship_day_examples(orders, table(spark, "order_lines", []))
    waiting = analytics.predict_ship_days(examples).collect()
    assert [(r.order_id, r.predicted_ship_days) for r in waiting] == [(1, None)]
    assert analytics.predict_ship_days(examples.limit(0)).collect() == []
