"""Bounded-memory summaries for corpora too large for exact answers.

Distinct counts use Spark's built-in HyperLogLog sketches and frequent tokens
its frequent-items sketch. Both merge map-side, so each task sends one summary
of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Registers of a HyperLogLog sketch, as a power of two. 2^14 registers give a
# relative standard error of about 0.8%.
DISTINCT_LG_K = 14

# For a few groups with many values each: 2^18 registers give about 0.2%.
PRECISE_LG_K = 18

# Tokens tracked by a frequent-items sketch. 10,000 keep the error of any count
# below 0.04% of all tokens.
TOP_WORDS_CAPACITY = 10_000


def approx_distinct(df: DataFrame, by: list[str], value: str, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct values of ``value`` per group, as a 64-bit count."""
    sketch = F.hll_sketch_agg(F.col(value), lg_k)
    return df.groupBy(*by).agg(F.round(F.hll_sketch_estimate(sketch)).cast("bigint").alias("n_distinct_est"))


def distinct_sketches(df: DataFrame, by: list[str], value: str, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """A mergeable distinct-count sketch of ``value`` per group (column ``sketch``)."""
    return df.groupBy(*by).agg(F.hll_sketch_agg(F.col(value), lg_k).alias("sketch"))


def merge_distinct_sketches(sketches: DataFrame, by: list[str]) -> DataFrame:
    """Merges sketches per group and estimates the distinct count."""
    merged = F.hll_union_agg(F.col("sketch"), True)
    return sketches.groupBy(*by).agg(F.round(F.hll_sketch_estimate(merged)).cast("bigint").alias("n_distinct_est"))


def frequent_tokens(tokens: DataFrame, k: int, capacity: int = TOP_WORDS_CAPACITY) -> DataFrame:
    """The k tokens with the largest estimated counts: token, n_est."""
    summary = tokens.agg(F.expr(f"approx_top_k(token, {int(k)}, {int(capacity)})").alias("top"))
    return summary.select(F.inline("top")).toDF("token", "n_est")
