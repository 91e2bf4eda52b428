"""Reports over time and over levels: shipping times, headcounts, subtotals, retention and price levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import days_crossed
from salesmart.functions.money import TOTAL_TYPE, line_value, round_percent
from salesmart.plans.inputs import distinct_purchase_lines


def estimate_shipping_times(current_orders: DataFrame) -> DataFrame:
    """Share of each carrier's orders that still wait after so many days (Kaplan-Meier estimate).

    Orders that have not shipped count among those at risk for as long as they have waited, so
    a carrier doesn't look fast because its slow orders are still open. Counts per carrier and
    day are summed first; what follows works on those few rows.
    """
    now = current_orders.agg(F.max("modified_at")).scalar()
    per_day = (current_orders
               .select("ship_method_id", "ship_date",
                       days_crossed("order_date", F.coalesce("ship_date", now)).alias("days"))
               .groupBy("ship_method_id", "days")
               .agg(F.count("*").alias("orders"), F.count("ship_date").alias("shipped")))
    by_days = Window.partitionBy("ship_method_id").orderBy("days")
    this_long = by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    until_now = by_days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = per_day.withColumn("at_risk", F.sum("orders").over(this_long))
    share = F.product(1 - F.col("shipped") / F.col("at_risk")).over(until_now)
    return (at_risk.withColumn("waiting_share", share).where("shipped > 0")
            .select("ship_method_id", F.col("days").cast("int").alias("days"), "at_risk", "shipped",
                    "waiting_share"))


def report_department_headcount_history(people: DataFrame) -> DataFrame:
    """Periods of unchanged headcount per department, and whether it is the department's peak.

    Assignments of one person that overlap or touch are joined first. Their starts and ends
    are then swept in order of time: summed per moment, so that someone who follows
    another at once changes nothing, and added up along the way.
    """
    held = people.select("person_id", F.inline("departments")).where(
        F.col("department").isNotNull() & F.col("start_date").isNotNull()
        & (F.col("end_date").isNull() | (F.col("end_date") > F.col("start_date"))))
    own = Window.partitionBy("person_id", "department").orderBy("start_date", "end_date")
    before = own.rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max(F.struct(F.col("end_date").isNull().alias("open"), "end_date"))
    apart = F.col("_reach").isNull() | (~F.col("_reach.open") & (F.col("start_date") > F.col("_reach.end_date")))
    stays = (held.withColumn("_reach", reach.over(before))
             .withColumn("_stay", F.sum(apart.cast("int")).over(own.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("person_id", "department", "_stay")
             .agg(F.min("start_date").alias("start_date"), reach["end_date"].alias("end_date")))

    moves = F.array(F.struct(F.col("start_date").alias("valid_from"), F.lit(1).alias("change")),
                    F.struct(F.col("end_date").alias("valid_from"), F.lit(-1).alias("change")))
    changes = (stays.select("department", F.inline(moves)).where(F.col("valid_from").isNotNull())
               .groupBy("department", "valid_from").agg(F.sum("change").alias("change")).where("change != 0"))
    in_time = Window.partitionBy("department").orderBy("valid_from")
    return (changes.select(
        "department", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"),
        F.sum("change").over(in_time).alias("employees"))
        .withColumn("is_peak", F.col("employees") == F.max("employees").over(Window.partitionBy("department")))
        .where("employees > 0"))


SALES_LEVELS = ["territory_group", "territory_name", "category_name", "order_year"]


def report_sales_subtotals(current_orders: DataFrame, distinct_lines: DataFrame, products: DataFrame,
                           product_classes: DataFrame) -> DataFrame:
    """Units and value by territory group, territory, category and year, with all subtotals.

    ``summed`` names the columns that a row adds up over, which tells a total from a missing
    name. Lines are summed once at the finest level; the subtotals add up those sums.
    """
    categories = products.join(product_classes, "subcategory_id").select("product_id", "category_name")
    orders = current_orders.select("order_id", "territory_group", "territory_name",
                                   F.year("order_date").alias("order_year"))
    finest = (distinct_lines.join(orders, "order_id").join(categories, "product_id", "left")
              .groupBy(*SALES_LEVELS)
              .agg(F.sum("order_qty").alias("units"), F.sum(line_value()).alias("value")))
    sets = [region + category + year for region in (SALES_LEVELS[:2], SALES_LEVELS[:1], [])
            for category in ([SALES_LEVELS[2]], []) for year in ([SALES_LEVELS[3]], [])]
    summed = F.array_compact(F.array(*(F.when(F.grouping(c) == 1, c) for c in SALES_LEVELS)))
    return (finest.groupingSets([[F.col(c) for c in s] for s in sets], *map(F.col, SALES_LEVELS))
            .agg(summed.alias("summed"), F.sum("units").alias("units"),
                 F.coalesce(F.sum("value"), F.lit(0)).cast(TOTAL_TYPE).alias("sales_value"))
            .where(F.col("units").isNotNull()))


def report_customer_retention(current_orders: DataFrame) -> DataFrame:
    """Of the customers won in a month, how many ordered again in each later month.

    Orders are reduced to one row per customer and month at once, so a customer with very
    many orders has no more rows than there are months.
    """
    active = (current_orders.where("customer_id is not null")
              .select("customer_id", F.trunc("order_date", "month").alias("month")).distinct())
    first = F.min("month").over(Window.partitionBy("customer_id"))
    per_month = (active.withColumn("cohort_month", first)
                 .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_after"))
                 .agg(F.count("*").alias("customers")))
    won = F.max(F.when(F.col("months_after") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return (per_month.withColumn("cohort_size", won)
            .withColumn("percent", round_percent("customers", "cohort_size")))


def detect_price_changes(purchase_lines: DataFrame) -> DataFrame:
    """Periods of one purchase price level per product, found by optimal segmentation.

    A product's mean prices per month are divided into periods so that the squared differences
    to each period's mean, plus a penalty for every period, add up to the least. The
    penalty is 3 ln(n) times the noise, taken from the steps between neighbouring months, so it
    follows the scale of the prices. Ties go to fewer periods, then to earlier changes.

    Lines are reduced to months first; a product then has a short series, which is solved
    from its end: the best division of what follows a month is known when that month is reached.
    """
    lines = distinct_purchase_lines(purchase_lines.select(
        "purchase_order_id", "line_no", "product_id", "order_date", "unit_price"))
    # divided as decimals, so that months of one price have exactly equal means
    months = (lines.groupBy("product_id", F.trunc("order_date", "month").alias("month"))
              .agg((F.sum("unit_price") / F.count("unit_price")).cast("double").alias("price"))
              .where("price is not null"))
    product = Window.partitionBy("product_id")
    in_time = product.orderBy("month")
    step = F.col("price") - F.lag("price").over(in_time)
    centred = F.col("price") - F.avg("price").over(product)
    series = (months.select("product_id", "month", "price", step.alias("step"), centred.alias("x"))
              .groupBy("product_id")
              .agg(F.sort_array(F.collect_list(F.struct("month", "price", "x"))).alias("months"),
                   (F.avg(F.col("step") * F.col("step")) / 2).alias("noise"))
              .withColumn("noise", F.when(F.col("noise") > 0, F.col("noise")).otherwise(1.0)))

    def running(value):
        return F.aggregate("months", F.array(F.lit(0.0)), lambda sums, m: F.concat(
            sums, F.array(F.element_at(sums, -1) + value(m))))

    def best_from(solved, start):
        """The best division of the months from ``start`` on; ``solved`` has those of later months."""
        def ending(rest, later):
            end = start + later + 1
            total = F.get("sums", end) - F.get("sums", start)
            spread = F.get("squares", end) - F.get("squares", start) - total * total / (end - start)
            cost = spread / F.col("noise") + 3 * F.log(F.size("months")) + rest["cost"]
            return F.struct(F.round(cost, 9).alias("cost"), (rest["periods"] + 1).alias("periods"),
                            F.concat(F.array(end), rest["ends"]).alias("ends"))
        return F.array_min(F.transform(solved, ending))

    nothing = F.struct(F.lit(0.0).alias("cost"), F.lit(0).alias("periods"),
                       F.array().cast("array<int>").alias("ends"))
    solved = F.aggregate(F.sequence(F.size("months") - 1, F.lit(0), F.lit(-1)), F.array(nothing),
                         lambda later, start: F.concat(F.array(best_from(later, start)), later))
    ends = (series.withColumn("sums", running(lambda m: m["x"]))
            .withColumn("squares", running(lambda m: m["x"] * m["x"]))
            .withColumn("ends", F.get(solved, F.lit(0))["ends"]))
    periods = ends.select("product_id", F.explode(F.transform("ends", lambda end, i: F.slice(
        "months", F.when(i == 0, 0).otherwise(F.get("ends", i - 1)) + 1,
        end - F.when(i == 0, 0).otherwise(F.get("ends", i - 1))))).alias("period"))
    price = F.aggregate("period", F.lit(0.0), lambda total, m: total + m["price"]) / F.size("period")
    return (periods.select("product_id", F.get("period", F.lit(0))["month"].alias("first_month"),
                           F.element_at("period", -1)["month"].alias("last_month"), price.alias("price"))
            .withColumn("previous_price", F.lag("price").over(product.orderBy("first_month"))))
