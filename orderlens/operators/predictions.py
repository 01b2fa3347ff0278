"""What customers will buy in the coming quarter, learnt from past sales.

Every model is tested on time: it learns from quarters that ended before the
day `as_of` and is judged by the quarter that begins on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.config import JobParams
from orderlens.functions.columns import is_counted_status
from orderlens.operators.order_state import current_orders, sold_lines
from orderlens.session import materialize
from orderlens.sources.tables import ShopTables

QUARTER_MONTHS = 3
TRAINING_QUARTERS = 4
BULK_UNITS = 10
GROWTH_RATES = [k / 50 for k in range(151)]  # 0 to 3
FEATURES = ["recency", "tenure", "orders", "orders_quarter", "orders_year"]


def _months(day: dt.date | Column, months: int) -> Column:
    return F.add_months(day if isinstance(day, Column) else F.lit(day), months)


def purchase_features(purchases: DataFrame, as_of: Column) -> DataFrame:
    """One row per customer with a purchase before as_of: how recently, how long and how often it has bought.

    purchases has one row per customer_id, order_id and order_date. bought
    tells whether the customer buys within three months from as_of; no feature
    depends on it. Counts and days are on a log scale.
    """
    day, until = F.col("order_date"), _months(as_of, QUARTER_MONTHS)
    past = day < as_of

    def orders_since(months: int) -> Column:
        return F.log1p(F.count_if(past & (day >= _months(as_of, -months))))

    return purchases.groupBy("customer_id").agg(
        F.log1p(F.date_diff(as_of, F.max(F.when(past, day))).cast("double")).alias("recency"),
        F.log1p(F.date_diff(as_of, F.min(F.when(past, day))).cast("double")).alias("tenure"),
        F.log1p(F.count_if(past)).alias("orders"),
        orders_since(QUARTER_MONTHS).alias("orders_quarter"),
        orders_since(12).alias("orders_year"),
        F.coalesce(F.bool_or((day >= as_of) & (day < until)), F.lit(False)).alias("bought"),
    ).where(F.col("recency").isNotNull())


def repurchase_scores(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Chance that each past customer buys within three months from as_of.

    A logistic regression learns from the four quarters before as_of: from what
    was known when each began, and from who bought in it. Returns customer_id,
    probability and bought (what really happened). With no earlier quarter to
    learn from, every probability is 0.5.
    """
    purchases = materialize(
        lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_id", "order_date").agg(F.count(F.lit(1)).alias("lines")).drop("lines")
    )
    past = purchases.where(F.col("order_date") < F.lit(as_of))
    quarters = [purchase_features(past, _months(as_of, -QUARTER_MONTHS * k)) for k in range(1, TRAINING_QUARTERS + 1)]
    training = quarters[0]
    for quarter in quarters[1:]:
        training = training.unionByName(quarter)
    training = materialize(training.withColumn("label", F.col("bought").cast("double")))
    now = purchase_features(purchases, F.lit(as_of))
    if training.isEmpty():
        return now.select("customer_id", F.lit(0.5).alias("probability"), "bought")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(regParam=0.001),
    ]).fit(training)
    scored = model.transform(now.withColumn("label", F.lit(0.0)))
    return scored.select("customer_id", F.get(vector_to_array("probability"), F.lit(1)).alias("probability"), "bought")


def product_demand(tables: ShopTables, as_of: dt.date, params: JobParams = JobParams()) -> DataFrame:
    """Expected and actual units of each product in the three months from as_of.

    A product's base is the mean of its last four quarters, the latest weighing
    most. Lines count with at most BULK_UNITS there: a single bulk purchase says
    little about the next quarter. The base is scaled by the growth that would
    have forecast the quarter before as_of with the smallest absolute error.
    Returns product_id, expected_units and actual_units for products sold before
    as_of.
    """
    orders = current_orders(tables.orders).where(F.col("order_date").isNotNull() & is_counted_status(params.excluded_status))
    lines = sold_lines(tables, orders.select("order_id", "order_date"), params)
    day = F.col("order_date")

    def units(quarter: int, quantity: Column) -> Column:
        """Sum over the lines dated in a quarter, counted from as_of."""
        inside = (day >= _months(as_of, QUARTER_MONTHS * quarter)) & (day < _months(as_of, QUARTER_MONTHS * (quarter + 1)))
        return F.coalesce(F.sum(F.when(inside, quantity)), F.lit(0)).cast("long")

    quantity = F.col("quantity")
    usual = F.greatest(F.least(quantity, F.lit(BULK_UNITS)), F.lit(0))
    sold = materialize(
        lines.groupBy("product_id").agg(
            F.min(day).alias("first_day"), units(0, quantity).alias("actual_units"), units(-1, quantity).alias("last_units"),
            *[units(-k, usual).alias(f"usual_{k}") for k in range(1, TRAINING_QUARTERS + 2)],
        ).where(F.col("first_day") < F.lit(as_of))
    )

    def base(quarters_ago: int) -> Column:
        """The base as it stood so many quarters before as_of."""
        weights = range(TRAINING_QUARTERS, 0, -1)
        return sum(F.col(f"usual_{quarters_ago + k}") * w for k, w in enumerate(weights, start=1)) / F.lit(float(sum(weights)))

    errors = sold.agg(*[F.sum(F.abs(F.col("last_units") - base(1) * F.lit(g))) for g in GROWTH_RATES]).first()
    growth = min((error, abs(g - 1), g) for error, g in zip(errors, GROWTH_RATES))[2] if errors[0] is not None else 1.0
    return sold.select("product_id", (base(0) * F.lit(growth)).alias("expected_units"), "actual_units")
