"""Correlation of returns for every pair of products.

Returns form a matrix of minutes by products. It is cut into blocks of minutes
and of products, and each task multiplies two blocks. So only one row for each
pair and block of minutes is shuffled, not one for each pair and minute.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Minutes of a block, and the number of groups that products are dealt to.
BLOCK_MINUTES = 720
PRODUCT_GROUPS = 4

_SUMS = ("minutes", "sum_a", "sum_b", "squares_a", "squares_b", "products")
_PAIR_SCHEMA = ("product_a string, product_b string, " + ", ".join(f"{name} double" for name in _SUMS)
                + ", least_a double, most_a double, least_b double, most_b double")


def minute_returns(candles: DataFrame) -> DataFrame:
    """Change of the close from one minute to the next, where both have a candle
    and the earlier close is not 0: product_id, minute (since 1970) and change."""
    minute = F.floor(F.unix_seconds("window_start") / 60).cast("bigint")
    nothing, close = F.lit(None).cast("double"), F.col("price_close")
    # Each close counts for its own minute and as the earlier one of the next.
    uses = F.array(F.struct(minute.alias("minute"), close.alias("close"), nothing.alias("earlier")),
                   F.struct((minute + 1).alias("minute"), nothing.alias("close"), close.alias("earlier")))
    closes = candles.select("product_id", F.explode(uses).alias("use")).groupBy("product_id", F.col("use.minute").alias("minute")).agg(
        F.max("use.close").alias("close"), F.max("use.earlier").alias("earlier"))
    return closes.where("close is not null and earlier != 0").select(
        "product_id", "minute", (F.col("close") / F.col("earlier") - 1).alias("change"))


def _pair_sums(block: pd.DataFrame) -> pd.DataFrame:
    """Sums over the minutes of a block in which both products of a pair have a return."""
    first, second = block["first"].iloc[0], block["second"].iloc[0]
    table = block.pivot(index="minute", columns=["group", "product_id"], values="change")
    a, b = table[first], table[second]
    x, y = a.to_numpy(), b.to_numpy()
    has_x, has_y = (~np.isnan(x)).astype(float), (~np.isnan(y)).astype(float)
    x0, y0 = np.nan_to_num(x), np.nan_to_num(y)
    found = [has_x.T @ has_y, x0.T @ has_y, has_x.T @ y0, (x0**2).T @ has_y, has_x.T @ y0**2, x0.T @ y0]
    shape = found[0].shape
    least_a, most_a, least_b, most_b = (np.full(shape, sign * np.inf) for sign in (1, -1, 1, -1))
    for row_x, row_y in zip(x, y, strict=True):
        i, j = np.flatnonzero(~np.isnan(row_x)), np.flatnonzero(~np.isnan(row_y))
        at = np.ix_(i, j)
        least_a[at] = np.minimum(least_a[at], row_x[i][:, None])
        most_a[at] = np.maximum(most_a[at], row_x[i][:, None])
        least_b[at] = np.minimum(least_b[at], row_y[j])
        most_b[at] = np.maximum(most_b[at], row_y[j])
    names_a, names_b = np.array(a.columns, object), np.array(b.columns, object)
    i, j = np.nonzero(found[0])
    if first == second:
        i, j = i[names_a[i] < names_b[j]], j[names_a[i] < names_b[j]]
    rows = {"product_a": names_a[i], "product_b": names_b[j]}
    rows |= {name: sums[i, j] for name, sums in zip(_SUMS, found, strict=True)}
    rows |= {"least_a": least_a[i, j], "most_a": most_a[i, j], "least_b": least_b[i, j], "most_b": most_b[i, j]}
    return pd.DataFrame(rows)


def return_correlations(returns: DataFrame, block_minutes: int = BLOCK_MINUTES, groups: int = PRODUCT_GROUPS) -> DataFrame:
    """Pearson correlation of each pair of products over the minutes in which
    both have a return, at least two, rounded to 6 decimals. Null where one
    product's returns are all equal there. ``product_a`` is the smaller id.
    """
    group = F.pmod(F.xxhash64("product_id"), F.lit(groups)).cast("int")
    rows = returns.select("product_id", "minute", "change", group.alias("group"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("other"))
    rows = rows.select("product_id", "minute", "change", "group", F.floor(F.col("minute") / block_minutes).alias("block"),
                       F.least("group", "other").alias("first"), F.greatest("group", "other").alias("second"))

    def sums(block: pd.DataFrame) -> pd.DataFrame:
        # A pair of groups needs both; a group of its own is whole as it is.
        if block["group"].nunique() < 1 + (block["first"].iloc[0] != block["second"].iloc[0]):
            return pd.DataFrame()
        return _pair_sums(block)

    pairs = rows.groupBy("block", "first", "second").applyInPandas(sums, _PAIR_SCHEMA)
    # Pairs of two groups come in either order.
    swap = F.col("product_a") > F.col("product_b")
    sides = [F.when(swap, F.col(f"{name}_{b}")).otherwise(F.col(f"{name}_{a}")).alias(f"{name}_{a}")
             for name in ("product", "sum", "squares", "least", "most") for a, b in ("ab", "ba")]
    total = pairs.select(*sides, "minutes", "products").groupBy("product_a", "product_b").agg(
        *[F.sum(name).alias(name) for name in _SUMS], *[F.min(f"least_{x}").alias(f"least_{x}") for x in "ab"],
        *[F.max(f"most_{x}").alias(f"most_{x}") for x in "ab"]).where("minutes >= 2")
    spread = [F.col("minutes") * F.col(f"squares_{x}") - F.col(f"sum_{x}") ** 2 for x in "ab"]
    both = F.col("minutes") * F.col("products") - F.col("sum_a") * F.col("sum_b")
    corr = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), both / F.sqrt(spread[0]) / F.sqrt(spread[1])))
    varies = (F.col("least_a") < F.col("most_a")) & (F.col("least_b") < F.col("most_b")) & (spread[0] > 0) & (spread[1] > 0)
    return total.select("product_a", "product_b", F.col("minutes").cast("bigint"), F.when(varies, F.round(corr, 6)).alias("corr"))
