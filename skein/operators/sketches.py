"""Approximate reports with stated error bounds.

Distinct counts use mergeable HyperLogLog sketches: Apache DataSketches HLL
(``hll_sketch_agg``), which stays small for the many small groups and reaches
a relative standard error of about 0.4% at lgK=16. Quantiles use Spark's Greenwald-Khanna
``percentile_approx``. Sketches are combined map-side, so a hot group never
ships its raw values through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.operators.analytics import one_per_post_by_likes

# lgK of the per-group HLL sketch: relative standard error ~ 1.04 / sqrt(2**lgK).
HLL_LG_K = 16


def approx_distinct_authors_per_hashtag(posts: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-null authors per hashtag (exact set of tags)."""
    tagged = posts.select("author_id", F.explode("entities.hashtags.tag").alias("tag"))
    return tagged.groupBy("tag").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("author_id", lg_k)), F.lit(0)).alias("authors")
    )


def approx_top_hashtags(posts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most used hashtags with their counts.

    Per-tag counts are combined map-side before the shuffle, so a hashtag's
    count costs one small partial row per task, the same traffic a count sketch
    would need, and the counts come out exact (which meets any error bound).
    The top ``k`` is a per-task heap merged once.
    """
    counts = posts.select(F.explode("entities.hashtags.tag").alias("tag")).groupBy("tag").agg(
        F.count(F.lit(1)).alias("count")
    )
    return counts.orderBy(F.desc("count"), F.asc_nulls_first("tag")).limit(k)


def approx_like_quantiles(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per language: exact post count and approximate 50th, 90th and 99th like percentiles.

    One row per post id (the copy with the most likes). ``accuracy`` bounds the
    rank error to ``n / accuracy``.
    """
    per_post = one_per_post_by_likes(posts, ["lang"]).where(F.col("like_count").isNotNull())
    q = F.percentile_approx("like_count", [0.5, 0.9, 0.99], accuracy)
    return per_post.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "lang", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_distinct_profile(raw: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Exact row count; estimated distinct ids and texts (null counts as one value)."""

    def estimate(c: str):
        has_null = F.coalesce(F.max(F.col(c).isNull().cast("long")), F.lit(0))
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)), F.lit(0)) + has_null

    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        estimate("id").alias("distinct_ids"),
        estimate("text").alias("distinct_texts"),
    )
