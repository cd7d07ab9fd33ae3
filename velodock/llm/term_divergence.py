"""How differently the sources of a language use its terms.

Terms are text of any length, but counting, filtering and comparing them needs their identity
only.  So strings stay where they were read: each task stores the terms it met with their counts,
and only 64-bit digests are shuffled to add the counts up.  Strings are joined back for what is
left, in the rare places that need them: to order the terms of the final report, and to see
whether a digest stands for two terms.  That is so where the smallest and the greatest string
under a digest differ; the counts of such a digest are split by string.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velodock.llm.batches import small_batches
from velodock.session import shared_root, stored

MIN_DOCUMENTS = 30  # of a language, for a term to be kept
TOP_TERMS = 50
SHARE = 1_000_000_000  # shares are whole numbers of billionths
SMOOTHING = 5  # added to every count
_COUNTED_BYTES = 16 << 20  # of text that a task counts at a time
_COMPARED = 4096  # terms compared at a time

# Terms are runs of ASCII letters and of all characters beyond ASCII; A-Z become lower case.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def text_terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order; none for null."""
    return (text or b"").translate(_TERM_BYTES).split()


class _Numbers(dict):
    """Numbers keys from 0 as they are first asked for."""

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        return number


def _counted(lang: str, sources: list[str], texts: list[bytes]) -> pa.RecordBatch:
    """Count the terms of one language's texts, each with its source."""
    number, names = _Numbers(), _Numbers()
    codes = [np.fromiter(map(number.__getitem__, terms), np.int64, len(terms)) for terms in map(text_terms, texts)]
    text_of = np.repeat(np.arange(len(texts)), [len(c) for c in codes])
    source_of = np.array([names[s] for s in sources])
    # Once per term and text, then once per term and source.
    pair, n = np.unique(np.concatenate(codes) * len(texts) + text_of, return_counts=True)
    term, text = np.divmod(pair, len(texts))
    documents = np.bincount(term, minlength=len(number))
    pair, place = np.unique(term * len(names) + source_of[text], return_inverse=True)
    total = np.zeros(len(pair), np.int64)
    np.add.at(total, place, n)
    term, source = np.divmod(pair, len(names))
    counts = pa.StructArray.from_arrays([pa.array(list(names), pa.string()).take(pa.array(source)), pa.array(total)],
                                        names=["source", "n"])
    starts = pa.array(np.searchsorted(term, np.arange(len(number) + 1)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(number), pa.string()), pa.array(list(number), pa.binary()).cast(pa.string()),
         pa.array(documents, pa.int64()), pa.ListArray.from_arrays(starts, counts)],
        names=["lang", "term", "documents", "counts"])


def local_counts(docs: DataFrame) -> DataFrame:
    """Terms as counted by each task: ``lang``, ``term``, ``documents`` and ``counts``.

    ``counts`` is an array of ``source`` and ``n``.  A term has one row per task and language, or a
    few in a task that reads much text.
    """
    small_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read: dict[str, tuple[list, list]] = defaultdict(lambda: ([], []))
        size = 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                if text:
                    read[lang][0].append(source)
                    read[lang][1].append(text)
                    size += len(text)
            if size > _COUNTED_BYTES:
                yield from (_counted(lang, *rows) for lang, rows in read.items())
                read.clear()
                size = 0
        yield from (_counted(lang, *rows) for lang, rows in read.items())

    return docs.select(*_group(docs), docs["text"].cast("binary").alias("text")).mapInArrow(
        count, "lang string, term string, documents bigint, counts array<struct<source: string, n: bigint>>")


def _group(docs: DataFrame) -> list[Column]:
    return [F.coalesce(docs[c], F.lit("")).alias(c) for c in ("lang", "source")]


def kept_terms(local: DataFrame, min_documents: int = MIN_DOCUMENTS,
               digest: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """The terms in at least ``min_documents`` documents of their language.

    ``local`` is as :func:`local_counts` returns it, and stored.  Returns ``lang``, ``term`` and
    ``counts``, an array of ``source`` and ``n`` with one entry per source that has the term.
    """
    local = local.withColumn("digest", digest(F.col("term")))

    def often(*key: str) -> DataFrame:
        return local.groupBy("lang", *key).agg(F.sum("documents").alias("documents")) \
            .where(F.col("documents") >= min_documents).select("lang", *key)

    def by_source(rows: DataFrame, *key: str) -> DataFrame:
        # Strings are compared apart from the counts, which are many more rows.
        texts = rows.groupBy("lang", *key).agg(F.min("term").alias("first"), F.max("term").alias("last"))
        return (rows.select("lang", *key, F.inline("counts"))
                .groupBy("lang", *key, "source").agg(F.sum("n").alias("n"))
                .groupBy("lang", *key).agg(F.collect_list(F.struct("source", "n")).alias("counts"))
                .join(texts, ["lang", *key]))

    # A stored table has a known size, so the strings are joined back without a shuffle while it is small.
    key = ["lang", "digest"]
    terms = stored(by_source(local.join(stored(often("digest"), "often"), key), "digest"), "terms")
    one = terms.where("first = last").select("lang", F.col("first").alias("term"), "counts")
    several = terms.where("first <> last").select(key)
    if several.isEmpty():
        return one
    split = local.join(several, key, "left_semi").join(often("term"), ["lang", "term"], "left_semi")
    return one.unionAll(by_source(split.drop("digest").withColumn("text", F.col("term")), "text")
                        .select("lang", F.col("text").alias("term"), "counts")).checkpoint()


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term, in whole billionths from 1; exact for any count."""
    part = F.lit(SHARE).cast("decimal(10,0)") * (count + SMOOTHING).cast("decimal(20,0)")
    return 1 + F.call_function("div", part, (total + SMOOTHING * terms).cast("decimal(20,0)"))


def _differences(terms: DataFrame) -> DataFrame:
    """Sum of the absolute differences of shares per pair of sources.

    ``terms`` has ``lang`` and ``shares``, an array with one share per source of the language.
    Returns ``lang``, ``i``, ``j`` and ``value`` for i <> j; tasks add up their terms first.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang")["shares"]:
                for first in range(0, len(rows), _COMPARED):
                    shares = np.stack(rows.iloc[first:first + _COMPARED].to_list())
                    total = sums.setdefault(lang, np.zeros((shares.shape[1],) * 2, np.int64))
                    for i in range(len(total)):
                        total[i] += np.abs(shares - shares[:, i:i + 1]).sum(axis=0)
        for lang, total in sums.items():
            for i, row in enumerate(total):
                others = np.flatnonzero(np.arange(len(row)) != i)
                yield pd.DataFrame({"lang": lang, "i": i, "j": others, "value": row[others]})

    return terms.select("lang", "shares").mapInPandas(compare, "lang string, i int, j int, value bigint") \
        .groupBy("lang", "i", "j").agg(F.sum("value").alias("value"))


def term_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS,
                    digest: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Compare the sources of every language by the terms they use.

    ``docs`` has ``lang``, ``source`` and ``text``; nulls count as '', repeated rows as documents of
    their own, and other columns are ignored.  A language keeps the terms that at least
    ``min_documents`` of its documents hold.  A term's share in a source or language is
    ``1 + floor(10**9 * (count + 5) / (N + 5 * V))``, N being all occurrences of kept terms there
    and V the number of kept terms.  Returns, per source that occurs in a language:

    * ``part`` 'pair': each other source as ``item``, and as ``value`` how far their shares differ,
      summed over all kept terms (0 if there are none);
    * ``part`` 'term': the ``top`` terms that the source holds and uses more than the language
      does, with the difference.

    ``rank`` counts from 1, by falling value, then by the item's UTF-8 bytes.  No documents give
    no rows.  ``digest`` makes a number of a term; any function gives the same result.
    """
    shared_root(docs.sparkSession)
    kept = kept_terms(stored(local_counts(docs), "counts"), min_documents, digest)
    totals = kept.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = (docs.select(*_group(docs)).distinct().join(totals, ["lang", "source"], "left")
               .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct(
                   "source", F.coalesce("total", F.lit(0)).alias("total")))).alias("sources"))
               .join(kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left")
               .checkpoint())

    all_n = F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, c: a + c["n"])
    all_total = F.aggregate("sources", F.lit(0).cast("bigint"), lambda a, s: a + s["total"])
    terms = (kept.join(sources, "lang").withColumn("held", F.map_from_entries("counts"))
             .withColumn("shares", F.transform("sources", lambda s: _share(
                 F.coalesce(F.col("held")[s["source"]], F.lit(0)), s["total"], F.col("terms"))))
             .withColumn("usual", _share(all_n, all_total, F.col("terms"))))

    names = sources.select("lang", F.posexplode("sources").alias("i", "s")).select("lang", "i", F.col("s.source"))
    pairs = (names.join(names.select("lang", F.col("i").alias("j"), F.col("source").alias("item")), "lang")
             .where("i <> j").join(_differences(terms), ["lang", "i", "j"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     F.coalesce("value", F.lit(0)).alias("value")))

    more = (terms.select("lang", F.col("term").alias("item"), "usual", "held", F.explode(F.arrays_zip(
                F.col("sources.source").alias("source"), F.col("shares").alias("share"))).alias("s"))
            .where(F.col("held")[F.col("s.source")].isNotNull() & (F.col("s.share") > F.col("usual")))
            .select("lang", F.col("s.source").alias("source"), F.lit("term").alias("part"), "item",
                    (F.col("s.share") - F.col("usual")).alias("value")))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", place).unionAll(more.withColumn("rank", place).where(F.col("rank") <= top))
