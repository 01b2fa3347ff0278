"""Which products each customer is most likely to buy for the first time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import JobParams
from orderlens.operators.joins import lookup_join
from orderlens.operators.ranking import global_rank
from orderlens.operators.reports import first_rows_per_group
from orderlens.session import materialize

QUARTER_MONTHS = 3
# Purchases of typical taste that a customer's own ones are weighed against.
PRIORS = [10, 100, 1000]
# Each purchase leads to a few candidates, so this bounds what one task sorts.
PURCHASES_PER_TASK = 100_000


def _candidates(first_bought: DataFrame, day: dt.date, length: int, params: JobParams) -> DataFrame:
    """Products that can be among a customer's best `length` new ones on a day, whatever prior is chosen.

    Within a category, products with more buyers always come first. So a list of
    `length` new products needs no more than the first so many of each category
    that the customer has not bought yet. Categories the customer does not know
    all weigh the same, so the head of the whole catalogue stands for them.
    What a customer bought stays one row until those few places are picked.
    """
    past = first_bought.where(F.col("first_day") < F.lit(day))
    products = materialize(past.groupBy("product_id").agg(F.min("category").alias("category"), F.count(F.lit(1)).alias("buyers")))
    best_first = [F.col("buyers").desc(), F.col("product_id")]
    ranked, size = global_rank(products, best_first)
    ranked, _ = global_rank(ranked.withColumnRenamed("row_rank", "overall"), [F.col("category"), *best_first])
    ranked = ranked.withColumnRenamed("row_rank", "place")
    everyone = products.agg(F.sum("buyers")).first()[0] or 0

    owned = lookup_join(
        past.select("customer_id", "product_id"), ranked.select("product_id", "category", "overall", "place"), "product_id", size,
        params, salt_columns=["customer_id", "product_id"],
    )
    customers = materialize(
        owned.repartition(everyone // PURCHASES_PER_TASK + 1, "customer_id")
        .groupBy("customer_id", "category")
        .agg(F.collect_list("place").alias("places"), F.collect_list("overall").alias("overall"))
        .groupBy("customer_id")
        .agg(F.collect_list(F.struct("category", "places", "overall")).alias("known"))
    )
    each = customers.select("customer_id", F.explode("known").alias("own")).select("customer_id", "own.category", "own.places")
    # No list reaches further down than the customer with most purchases does.
    deepest = each.groupBy("category").agg(F.max(F.size("places")).alias("deepest"))
    categories = materialize(
        ranked.groupBy("category")
        .agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("size"), F.sum("buyers").alias("category_buyers"))
        .join(deepest, "category")
    )
    bought = F.flatten("known.overall")
    most = customers.agg(F.max(F.size(bought))).first()[0] or 0
    heads = lookup_join(ranked, categories.select("category", "start", "deepest"), "category", categories.count(), params, ["product_id"])
    # One table of both orders: the whole catalogue under negative places, the categories one after the other above.
    places = materialize(
        heads.where(F.col("place") < F.col("start") + F.col("deepest") + length)
        .select("place", "product_id", "buyers", "category")
        .unionByName(ranked.where(F.col("overall") <= most + length).select((-F.col("overall")).alias("place"), "product_id", "buyers", "category"))
    )

    def first_new(start: F.Column, stop: F.Column, taken: F.Column) -> F.Column:
        return F.explode(F.slice(F.array_except(F.sequence(start, stop), taken), 1, length))

    own = F.size("places")
    familiar = lookup_join(each, categories, "category", categories.count(), params, ["customer_id"]).select(
        "customer_id",
        (own * F.lit(float(everyone)) / F.col("category_buyers")).alias("taste"),
        first_new(F.col("start"), F.col("start") + F.least(own + length, F.col("size")) - 1, F.col("places")).alias("place"),
    )
    popular = customers.select(
        "customer_id",
        F.lit(0.0).alias("taste"),
        F.col("known.category").alias("familiar"),
        first_new(F.lit(1).cast("long"), F.least(F.size(bought) + length, F.lit(size)).cast("long"), bought).alias("place"),
    ).withColumn("place", -F.col("place"))
    found = lookup_join(
        familiar.unionByName(popular, allowMissingColumns=True), places, "place", places.count(), params, salt_columns=["customer_id", "place"]
    )
    twice = F.coalesce(F.array_contains("familiar", F.col("category")), F.lit(False))
    return found.where(~twice).select("customer_id", "product_id", "taste", "buyers")


def _best(candidates: DataFrame, prior: int, length: int) -> DataFrame:
    score = F.col("buyers") * (1 + F.col("taste") / F.lit(float(prior)))
    scored = candidates.select("customer_id", "product_id", score.alias("score"))
    return first_rows_per_group(scored, "customer_id", [F.col("score").desc(), F.col("product_id")], length)


def _bought_next(first_bought: DataFrame, day: dt.date) -> DataFrame:
    """Customers and the products they bought for the first time in the quarter from a day on."""
    until = F.add_months(F.lit(day), QUARTER_MONTHS)
    return first_bought.where((F.col("first_day") >= F.lit(day)) & (F.col("first_day") < until)).select("customer_id", "product_id")


def recommended_products(lines: DataFrame, as_of: dt.date, params: JobParams = JobParams(), length: int = 10) -> DataFrame:
    """The products each past customer is most likely to buy for the first time from as_of on.

    A product scores by its number of buyers, raised where the customer buys its
    category more often than others do. How much that counts is learnt from the
    quarter before as_of: the prior is taken whose lists would have met most
    purchases. Returns customer_id, rank (from 1), product_id and bought, whether
    the customer bought it within three months. Customers without a purchase
    before as_of get no list.
    """
    first_bought = materialize(
        lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", "product_id")
        .agg(F.min("order_date").alias("first_day"), F.coalesce(F.min("category"), F.lit("")).alias("category"))
    )
    month = as_of.year * 12 + as_of.month - 1 - QUARTER_MONTHS
    before = dt.date(month // 12, month % 12 + 1, min(as_of.day, 28))
    past = first_bought.where(F.col("first_day") < F.lit(as_of))
    trial, met = _candidates(past, before, length, params), _bought_next(past, before)
    hits = {prior: _best(trial, prior, length).join(met, ["customer_id", "product_id"]).count() for prior in PRIORS}
    prior = max(PRIORS, key=lambda p: (hits[p], p))
    best = _best(_candidates(first_bought, as_of, length, params), prior, length)
    met = _bought_next(first_bought, as_of).withColumn("bought", F.lit(True))
    return best.join(met, ["customer_id", "product_id"], "left").select(
        "customer_id", F.col("rank_no").cast("int").alias("rank"), "product_id", F.coalesce("bought", F.lit(False)).alias("bought")
    )
