"""How document filters interact, whatever the order they are applied in.

A filter that looks strict alone may remove nothing once others have run.  Each document is
reduced to a mask with one bit per filter that it fails, and equal masks are counted, so the
orders are worked out on at most ``2 ** filters`` mask cells however large the corpus is.

What a step does depends on its filter and on the set of filters before it, not on their order.
So the cells are summed once for each filter and set, and each step of every order looks its sums
up.  That takes the same few stages for any number of partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velodock.session import shared_root

MIN_WORDS = 200
_SPACES = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Filters on one text, by letter: whether it fails.

    * A: it has under 200 words;
    * B: under half of its words are distinct;
    * C: over 3 % of its characters are the capitals A to Z;
    * D: it holds one of ``# $ % & * |``.

    Words are cut at ASCII white space and compared with their case.
    """
    words = F.array_remove(F.split(text, _SPACES), "")
    count = F.size(words).cast("bigint")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": count < MIN_WORDS,
            "B": 100 * F.size(F.array_distinct(words)).cast("bigint") < 50 * count,
            "C": 100 * capitals.cast("bigint") > 3 * F.length(text).cast("bigint"),
            "D": text.rlike("[#$%&*|]")}


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part, set of failed filters and label.

    Returns ``part`` (the ``lang``, '' if null), ``mask``, ``good``, ``toxic`` and
    ``documents``.  Bit i of ``mask`` is the filter with the i-th letter: those of
    :func:`text_failures` and E, which a text fails that a smaller ``doc_id`` has too.

    Null texts count as empty.  A null ``doc_id`` comes after all others and has no label; rows
    repeated under one id are documents of their own, of which none is the smaller.  A document
    is good or toxic if any of its rows in ``labels`` says so.  Other columns are ignored.

    Texts are only hashed; copies are counted before they are shuffled, and the first of each
    group is found by its id too, so no group of copies gathers in one task.
    """
    shared_root(docs.sparkSession)
    text = F.coalesce(docs["text"], F.lit(""))
    failures = text_failures(text)
    bits = reduce(Column.bitwiseOR, [F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failures.values())])
    copy = 1 << len(failures)
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    mark = lambda name: F.coalesce(F.col(name), F.lit(0)).alias(name)
    copies = (docs.select(docs["doc_id"], F.coalesce(docs["lang"], F.lit("")).alias("part"),
                          F.unhex(F.sha2(text, 256)).alias("digest"), bits.alias("mask"))
              .groupBy("digest", "doc_id", "part", "mask").agg(F.count("*").alias("documents"))
              .join(marks, "doc_id", "left")
              .select("digest", "doc_id", "part", "mask", mark("good"), mark("toxic"), "documents")
              .checkpoint())
    first = copies.groupBy("digest").agg(F.min("doc_id").alias("_first")).withColumnRenamed("digest", "_digest")
    firsts = copies.join(first, (F.col("digest") == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("_first")))
    cell = ["part", "mask", "good", "toxic"]
    as_copy = F.col("mask").bitwiseOR(F.lit(copy)).alias("mask")
    return (copies.select("part", as_copy, "good", "toxic", "documents")
            .unionAll(firsts.select("part", as_copy, "good", "toxic", -F.col("documents")))
            .unionAll(firsts.select(*cell, "documents"))
            .groupBy(cell).agg(F.sum("documents").alias("documents")).where("documents > 0"))


def _unused(applied: Column, filters: Column) -> Column:
    """Those of ``filters`` whose bit is not in ``applied``, one row each."""
    return F.explode(F.filter(filters, lambda f: applied.bitwiseAND(f["bit"]) == 0)).alias("f")


def _order_steps(spark: SparkSession, filters: Column, count: int) -> DataFrame:
    """Each step of every order of the filters, with the bits of those applied before it."""
    orders = spark.range(1).select(F.lit("").alias("filter_order"), F.lit(0).alias("applied"), F.lit(None).cast(
        "array<struct<step: int, letter: string, applied: int>>").alias("steps"))
    for step in range(1, count + 1):
        this = F.array(F.struct(F.lit(step).alias("step"), F.col("f.letter").alias("letter"), "applied"))
        orders = (orders.select("*", _unused(F.col("applied"), filters))
                  .select(F.concat("filter_order", "f.letter").alias("filter_order"),
                          F.col("applied").bitwiseOR(F.col("f.bit")).alias("applied"),
                          (this if step == 1 else F.concat("steps", this)).alias("steps")))
    return orders.select("filter_order", F.inline("steps"))


def audit_orders(cells: DataFrame, letters: str = "ABCDE") -> DataFrame:
    """What each filter does at each step of every order of the filters.

    ``cells`` is as :func:`failure_cells` returns it; bit i of a mask is the i-th of ``letters``.
    Returns, per ``part``, ``filter_order`` (the letters as applied) and ``step`` from 1, that
    step's ``letter`` and documents of the part:

    * ``kept`` after the step, ``removed`` by it, ``redundant``: failing it, but removed before;
    * ``unique_fails``: failing no other filter;
    * ``good_lost`` and ``toxic_lost``: removed by it and labelled so;
    * ``shapley``: what the filter removes, summed over all orders.

    No cells give no rows.
    """
    filters = F.array(*[F.struct(F.lit(letter).alias("letter"), F.lit(1 << i).alias("bit"))
                        for i, letter in enumerate(letters)])
    mask, bit, applied = F.col("mask"), F.col("f.bit"), F.col("applied")
    fails = mask.bitwiseAND(bit) != 0
    gone = mask.bitwiseAND(applied) != 0  # removed by an earlier filter
    total = lambda condition, *marks: F.sum(F.when(condition, reduce(
        Column.__mul__, map(F.col, marks), F.col("documents"))).otherwise(0))
    effects = (cells.select("*", F.explode(F.sequence(F.lit(0), F.lit((1 << len(letters)) - 1))).alias("applied"))
               .select("*", _unused(applied, filters))
               .groupBy("part", "f.letter", "applied")
               .agg(total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"),
                    total(fails & gone).alias("redundant"), total(mask == bit).alias("unique_fails"),
                    total(fails & ~gone, "good").alias("good_lost"), total(fails & ~gone, "toxic").alias("toxic_lost")))
    steps = _order_steps(cells.sparkSession, filters, len(letters))
    return (effects.join(F.broadcast(steps), ["letter", "applied"])
            .select("part", "filter_order", "step", "letter", "kept", "removed", "redundant", "unique_fails",
                    "good_lost", "toxic_lost",
                    F.sum("removed").over(Window.partitionBy("part", "letter")).alias("shapley")))
