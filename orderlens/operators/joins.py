"""Inner equi-joins of a large fact table to a lookup table, safe under skew.

Strategy, chosen per join:

1. The lookup side has at most `broadcast_max_rows` rows (measured with a
   count, not guessed): broadcast it. The fact side is never shuffled, so a
   hot key costs nothing extra.
2. Otherwise both sides shuffle on the key. Keys that hold a large share of
   the fact rows (found from a deterministic sample of the fact keys) are
   salted: their fact rows are spread over several salt values by a hash of
   the row and its input split, and only their lookup rows are replicated
   once per salt value.
   Cold keys keep salt 0 and join as usual. Adaptive skew-join handling in
   Spark stays on as a second line of defence.

Which keys get salted only affects speed, never the result: every fact row
meets exactly the lookup rows of its key, once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import JobParams

_SALT = "_join_salt"


def find_hot_keys(
    facts: DataFrame,
    key: str,
    share: float,
    sample_fraction: float = 0.01,
    seed: int = 17,
) -> dict:
    """Keys estimated to hold at least `share` of the fact rows, with estimated row counts.

    Estimated from a seeded sample, so the driver receives at most about
    1/share keys. The estimate only steers salting; it never changes results.
    """
    sampled = facts.select(key).where(F.col(key).isNotNull()).sample(
        fraction=sample_fraction, seed=seed
    )
    counts = sampled.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total_est = sampled.count()
    if total_est == 0:
        return {}
    threshold = max(2, math.ceil(share * total_est))
    hot = counts.where(F.col("n") >= threshold).collect()
    return {r[key]: int(r["n"] / sample_fraction) for r in hot}


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    hot: dict,
    rows_per_salt: int,
    salt_columns: list[str],
    how: str = "inner",
) -> DataFrame:
    """Shuffle join on (key, salt) with only the hot keys' lookup rows replicated."""
    salts = {}
    for k, n in hot.items():
        s = max(1, math.ceil(n / rows_per_salt))
        if s > 1:
            salts[k] = s
    if not salts:
        return facts.join(lookup, key, how)
    salt_map = F.create_map(*[F.lit(x) for kv in salts.items() for x in kv])
    n_salts = F.coalesce(F.try_element_at(salt_map, F.col(key)), F.lit(1))
    # The input partition's id joins the row's columns in the hash, so exact
    # copies of a row held in different splits take different salts too. A
    # retried task reads the same split under the same id, so every row still
    # goes to the same place again.
    row_hash = F.xxhash64(F.spark_partition_id(), *[F.col(c) for c in salt_columns])
    salted_facts = facts.withColumn(_SALT, F.pmod(row_hash, n_salts.cast("long")))
    salted_lookup = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0).cast("long"), (n_salts - 1).cast("long")))
    )
    return salted_facts.join(salted_lookup, [key, _SALT], how).drop(_SALT)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    lookup_rows: int,
    params: JobParams,
    salt_columns: list[str],
    how: str = "inner",
    hot_keys=None,
) -> DataFrame:
    """Inner (or left) join on `key`; broadcast when the lookup side's row count is bounded.

    lookup_rows must be the lookup side's measured row count. salt_columns
    identify a fact row (they seed its salt deterministically, so a retried
    task sends every row to the same place again). hot_keys, when given, is
    a function returning {key value: estimated rows}, called only on the
    shuffled path (for example a cached estimate from the unfiltered table).
    """
    if lookup_rows <= params.broadcast_max_rows:
        return facts.join(F.broadcast(lookup), key, how)
    if hot_keys is not None:
        hot = hot_keys()
    else:
        hot = find_hot_keys(facts, key, params.hot_key_share)
    return salted_join(facts, lookup, key, hot, params.rows_per_salt, salt_columns, how)
