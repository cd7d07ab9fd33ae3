"""Near-duplicate documents by SimHash fingerprints and covering-code anchors.

A fingerprint summarises a document's word shingles in 64 bits; documents are linked when
their fingerprints differ in at most three bits.  To find all links without comparing all
fingerprints, the words of a covering code serve as anchors:

* Three differing bits over two halves leave a half with at most one, so each half is
  searched for fingerprints within one bit of each other.
* Within a half the anchors are the words of the perfect Hamming code of length 31, whose
  covering radius is 1: every value has one *home* anchor at most one bit away.  A value
  is also replicated to every anchor within radius plus threshold (1 + 1 bits), sixteen at
  most, so any two values within one bit meet at the home anchor of either.

Only distinct fingerprints are compared, so any number of equal documents costs one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velodock.llm.batches import small_batches
from velodock.llm.components import connected_components
from velodock.session import shared_root

MAX_BITS = 3
HASH_SEED = 42
_BLOCK = 65536  # shingles whose bits are counted at a time
_CODE_BITS = 31


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text (0 if it has no word).

    A-Z become lower case, words end at ASCII white space, and each run of
    ``shingle_words`` words (all words of a shorter text) is hashed with XXH64.  A bit is
    set if it is set in more than half of the hashes, repeats included.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    starts, ends = starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist()
    counts = np.zeros(64, np.int64)
    for i in range(0, len(starts), _BLOCK):
        hashes = np.array([digest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts[i:i + _BLOCK], ends[i:i + _BLOCK])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, *others: str) -> DataFrame:
    """``doc_id``, ``fp``, the fingerprint as a signed bigint, and ``others`` of every document."""
    small_batches(docs.sparkSession)

    @F.pandas_udf("bigint")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            found = np.array([fingerprint(t, shingle_words) for t in batch], np.uint64)
            yield pd.Series(found.view(np.int64))

    return docs.select("doc_id", simhash("text").alias("fp"), *others)


def _syndrome(word: Column) -> Column:
    """Xor of the 1-based positions of a word's set bits; 0 for a word of the code."""
    total = F.lit(0)
    for k in range(5):
        mask = sum(1 << (p - 1) for p in range(1, _CODE_BITS + 1) if p >> k & 1)
        total = total + (F.bit_count(word.bitwiseAND(F.lit(mask))) % 2) * (1 << k)
    return total.cast("int")


def _flip(word: Column, position: Column) -> Column:
    """``word`` with the bit at a 1-based position flipped; position 0 flips nothing."""
    bit = F.shiftright(F.call_function("shiftleft", F.lit(1).cast("bigint"), position), 1)
    return word.bitwiseXOR(bit)


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct bigints ``fp`` that differ in 1 to 3 bits.

    A pair may be returned twice.
    """
    mask = F.lit((1 << _CODE_BITS) - 1)
    halves = prints.select("fp", F.posexplode(F.array(
        F.col("fp").bitwiseAND(mask), F.shiftrightunsigned("fp", 32).bitwiseAND(mask)))
        .alias("half", "word")).withColumn("s", _syndrome(F.col("word")))
    homes = halves.select("half", _flip(F.col("word"), F.col("s")).alias("anchor"),
                          F.col("fp").alias("a"))
    positions = F.filter(F.sequence(F.lit(0), F.lit(_CODE_BITS)),
                         lambda i: i < i.bitwiseXOR(F.col("s")))
    anchors = F.when(F.col("s") == 0, F.array("word")).otherwise(F.transform(
        positions, lambda i: _flip(_flip(F.col("word"), i), i.bitwiseXOR(F.col("s")))))
    guests = halves.select("half", F.explode(anchors).alias("anchor"), F.col("fp").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    return guests.join(homes, ["half", "anchor"]).where((F.col("a") < F.col("b")) & near) \
        .select("a", "b")


def _rooted(prints: DataFrame) -> DataFrame:
    """``fp`` and ``root``, equal for linked fingerprints, of every distinct ``fp``."""
    distinct = prints.select("fp").distinct().checkpoint()
    roots = connected_components(linked_fingerprints(distinct))
    return distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left") \
        .withColumn("root", F.coalesce("root", "fp"))


def simhash_groups(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: ``doc_id``, ``fp`` and ``component_id``, the
    smallest ``doc_id`` of the group.  Null and empty texts have fingerprint 0 and are
    linked like any other; a repeated document joins its own copy.  A null ``doc_id`` counts
    for a group only if it has no other.  Other columns are ignored, and no documents give no
    rows.
    """
    shared_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    rooted = (prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
              .join(_rooted(prints), "fp").checkpoint())
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fp", "component_id").checkpoint()
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, text: Column | None = None) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``doc_id``.

    Documents are compared by ``text``, or by the column of that name if it is not given.  Every
    row counts as a document, so a null ``doc_id`` stays if nothing is linked to it (it comes last
    in its group), and of rows that are repeated one stays.
    """
    text = F.col("text") if text is None else text
    digest = F.xxhash64(text, F.length(text))
    shared_root(docs.sparkSession)
    prints = fingerprints(docs.select("doc_id", text.alias("text"), digest.alias("digest")),
                          shingle_words, "digest").checkpoint()
    # Rows equal in id and text are one candidate, so that a group's first row has a name.
    rows = prints.groupBy("doc_id", "digest").agg(F.first("fp").alias("fp"), F.count("*").alias("n"))
    first = (rows.join(_rooted(prints), "fp").groupBy("root")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest", "n")).alias("row"))
             .select(F.col("row.doc_id").alias("_id"), F.col("row.digest").alias("_digest"), F.col("row.n").alias("_n"))
             .checkpoint())
    named = docs.withColumn("_text_digest", digest)
    chosen = lambda rows: named.join(
        rows, named["doc_id"].eqNullSafe(rows["_id"]) & (named["_text_digest"] == rows["_digest"]), "left_semi")
    kept, repeated = chosen(first.where("_n = 1")), first.where("_n > 1")
    if not repeated.isEmpty():
        kept = kept.union(chosen(repeated).dropDuplicates(["doc_id", "_text_digest"]))
    return kept.select(*docs.columns)
