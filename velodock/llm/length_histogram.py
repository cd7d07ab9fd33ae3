"""Token totals for every context limit from one exact histogram of document lengths.

Documents are reduced to counts per encoded length; prefix sums over the lengths then
answer totals, quantiles and truncated totals for any limit without another pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velodock.session import shared_root

_SPAN = 1024  # lengths summed together before the running totals


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Running totals per distinct value of the bigint column ``n_tokens``.

    Returns, per length L that occurs:

    * ``n_tokens`` (L), ``documents`` of that length;
    * ``documents_at_least`` and ``tokens_at_least``: documents of L tokens or more, and
      their tokens;
    * ``truncated_tokens``: all tokens left when every document is cut at L tokens;
    * ``share_up_to``: the share of documents of at most L tokens.

    Null lengths count as 0 and no rows give no rows.  The counts are checkpointed, so each
    document is encoded once.  Work after that depends on the number of distinct lengths only;
    running totals are taken within spans of lengths and over the spans' sums, so no task sees
    all lengths.
    """
    shared_root(lengths.sparkSession)
    bars = (lengths.groupBy(F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"))
            .agg(F.count("*").alias("documents")).checkpoint()
            .withColumn("span", F.floor(F.col("n_tokens") / _SPAN))
            .withColumn("tokens", F.col("n_tokens") * F.col("documents")))
    below = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy()
    spans = bars.groupBy("span").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")) \
        .select("span", F.coalesce(F.sum("d").over(below), F.lit(0)).alias("docs_below"),
                F.coalesce(F.sum("t").over(below), F.lit(0)).alias("tokens_below"),
                F.sum("d").over(total).alias("docs_all"), F.sum("t").over(total).alias("tokens_all"))
    inside = Window.partitionBy("span").orderBy("n_tokens")
    docs_to = F.col("docs_below") + F.sum("documents").over(inside)
    tokens_to = F.col("tokens_below") + F.sum("tokens").over(inside)
    return bars.join(spans, "span").withColumn("docs_to", docs_to).withColumn("tokens_to", tokens_to) \
        .select(
            "n_tokens", "documents",
            (F.col("docs_all") - F.col("docs_to") + F.col("documents")).alias("documents_at_least"),
            (F.col("tokens_all") - F.col("tokens_to") + F.col("tokens")).alias("tokens_at_least"),
            (F.col("tokens_to") + F.col("n_tokens") * (F.col("docs_all") - F.col("docs_to")))
            .alias("truncated_tokens"),
            (F.col("docs_to") / F.col("docs_all")).alias("share_up_to"))


def totals_at(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Per context limit: ``context_limit``, ``truncated_tokens``, ``documents_cut``.

    ``documents_cut`` counts the documents longer than the limit.  Exact for any limit,
    whether or not a document has that length; an empty histogram gives zeros.
    """
    asked = histogram.sparkSession.createDataFrame([(int(v),) for v in limits], "context_limit bigint")
    longer = F.col("n_tokens") > F.col("context_limit")
    return asked.join(histogram, F.lit(True), "left").groupBy("context_limit").agg(
        F.coalesce(F.sum(F.least("n_tokens", "context_limit") * F.col("documents")), F.lit(0))
        .alias("truncated_tokens"),
        F.coalesce(F.sum(F.when(longer, F.col("documents"))), F.lit(0)).alias("documents_cut"))


def length_quantiles(histogram: DataFrame, shares: Sequence[float]) -> DataFrame:
    """Per share q: ``share`` and ``n_tokens``, the least length that covers q of the documents."""
    asked = histogram.sparkSession.createDataFrame([(float(v),) for v in shares], "share double")
    return asked.join(histogram, F.col("share_up_to") >= F.col("share"), "left") \
        .groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))
