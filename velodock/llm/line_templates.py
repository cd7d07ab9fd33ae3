"""Line deduplication with a log-template tree.

Lines that many documents share (menus, notices, licence lines, "Posted by X on Y") carry
little text of their own.  They are found as log parsers find message templates, by a tree of
fixed depth: the first level is a line's number of tokens, the next ones its leading tokens,
where a token with a digit counts as a variable field.  Below, a template is the rest of the
line with its variable fields left open; in longer lines one part of the rest may vary as a
whole, so fields made of words are generalised too.  A template that occurs in enough
documents is dropped from all but the first of them.

Short lines may recur by chance, long ones hardly: the longer a line, the fewer documents have
to share its exact text, down to two for a passage of fifty words.  Templates with open parts
always need the full number, since what stands in those parts may be a document's own.  Lines
with more variable fields than constant words, such as rows of figures, have no template.

The larger a corpus, the more documents happen to share an ordinary short line, such as a line
of code or a short answer.  So short lines must also occur in a share of all documents, the
shorter the larger, and lines of one or two words are never dropped, nor those without a letter
or digit.

Everything runs on Spark's own functions.  A line is a few 64-bit template keys from the
first step on; text is shuffled once, to the documents that lose lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velodock.session import shared_root

MIN_DOCUMENTS = 10  # for the shortest lines and for templates with open parts
LONG_WORDS = 50  # a line of so many words recurs once two documents have it
_BYTES_PER_WORD = 10  # at most; so text written without spaces has a length too
_LENGTH_BITS = 6  # of a key, its last ones: the words of an exact line, or for open templates:
_OPEN = 51  # plus the words, up to SHORT_WORDS
MIN_WORDS = 3  # shorter lines are never dropped
SHORT_WORDS = 10  # shorter lines must occur in a share of the documents
SHORT_SHARE = 0.0005  # of all documents, for each word that a short line lacks to SHORT_WORDS
LEADING_TOKENS = 3
PARTS = 3  # of the tokens after the leading ones; one of them may vary
MIN_GENERALISED = 8  # tokens; shorter lines may only vary in fields with digits
_FIELD = "[0-9][^ \n]*"  # a variable field: a token from its first digit on
_MASK = "<*>"
_CONSTANT = r"(?<![^ ])[^ <]*\p{L}[^ <]*(?![^ ])"  # a token with a letter and no field
MIN_CONSTANTS = 2  # words of a template with fields


def template_keys(line: Column, text: Column) -> Column:
    """The keys of the templates that a line could belong to; none for one that always stays.

    ``line`` is ``text`` with its variable fields masked.  Tokens are cut at single spaces, by
    string functions alone, since splitting each line into an array costs several times as much.
    """
    n = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    # Counted once; as a plain expression it would be computed anew wherever it is used.
    return F.transform(F.array(n), lambda n: _keys(line, text, n))[0]


def _keys(line: Column, text: Column, n: Column) -> Column:
    """The same for a line of ``n`` tokens."""
    cut = [LEADING_TOKENS + F.floor(i * (n - LEADING_TOKENS) / PARTS).cast("int") for i in range(PARTS + 1)]
    first = lambda k: F.call_function("substring_index", line, F.lit(" "), k)
    hashed = lambda *parts: F.shiftleft(F.xxhash64(n, *parts), _LENGTH_BITS)
    key = lambda *parts: hashed(*parts).bitwiseOR((_OPEN + F.least(n, F.lit(SHORT_WORDS))).cast("bigint"))
    varied = [key(F.lit(i), first(cut[i]), F.when(n > cut[i + 1], first(cut[i + 1] - n)))
              for i in range(PARTS)]
    words = F.least(F.lit(LONG_WORDS), F.greatest(n, F.floor(F.octet_length(text) / _BYTES_PER_WORD)))
    exact = hashed(text).bitwiseOR(words.cast("bigint"))
    fields = (F.octet_length(line) - F.octet_length(F.replace(line, F.lit(_MASK), F.lit("")))) / len(_MASK)
    # Constant words beyond those that the template must have.
    spare = F.regexp_count(line, F.lit(_CONSTANT)) - F.greatest(fields, F.lit(MIN_CONSTANTS))
    with_fields = F.transform(F.array(spare), lambda left: F.when(left < 0, F.array(exact)).when(
        (n < MIN_GENERALISED) | (left < F.ceil((n - LEADING_TOKENS) / PARTS)), F.array(exact, key(line)))
        .otherwise(F.array(exact, key(line), *varied)))[0]
    stays = (words < MIN_WORDS) | ~text.rlike(r"[\p{L}\p{N}]")
    return (F.when(stays, F.array().cast("array<bigint>")).when(line != text, with_fields)
            .when(n < MIN_GENERALISED, F.array(exact)).otherwise(F.array(exact, *varied)))


def recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The lines to drop: ``doc_id``, ``digest`` (of the text) and ``pos``, counted from 0.

    A line is dropped if one of its templates occurs in ``min_documents`` documents or more,
    or its exact text in as many as its length asks for, unless its document is the one with
    the smallest ``doc_id`` among them.  A line of fewer than ``SHORT_WORDS`` words must also occur
    in ``SHORT_SHARE`` of all documents for each word that it is shorter.
    """
    shared_root(docs.sparkSession)
    keyed = (docs.where("text is not null")
             .select("doc_id", F.xxhash64("text").alias("digest"),
                     F.zip_with(F.split(F.regexp_replace("text", _FIELD, _MASK), "\n"), F.split("text", "\n"),
                                template_keys).alias("keys"))
             .checkpoint())
    code = F.col("key").bitwiseAND(F.lit((1 << _LENGTH_BITS) - 1))
    words = F.when(code < _OPEN, code).otherwise(code - _OPEN)
    by_length = F.when(code < _OPEN, F.floor(code * (min_documents - 2) / LONG_WORDS)).otherwise(0)
    share = keyed.count() * SHORT_SHARE * (SHORT_WORDS - words)
    needed = F.greatest(min_documents - by_length, share)
    templates = (keyed.select("doc_id", F.explode(F.array_distinct(F.flatten("keys"))).alias("key"))
                 .groupBy("key").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first"))
                 .where(F.col("documents") >= needed).select("key", "first").checkpoint())
    lines = keyed.select("doc_id", "digest", F.posexplode("keys").alias("pos", "line")) \
        .select("doc_id", "digest", "pos", F.explode("line").alias("key"))
    return (lines.join(templates, "key").where("doc_id <> first")
            .select("doc_id", "digest", "pos").distinct())


def drop_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                         whole: str | None = None) -> DataFrame:
    """``docs`` with the recurring lines taken out of ``text``.

    Every row and column is kept; a document made of recurring lines only has an empty text.
    Blank lines, null and empty texts stay as they are.  Documents are told apart by
    ``doc_id``; rows repeated under one id count as several documents and keep their lines if
    that id is the first.  No documents give no rows.  With ``whole``, a column of that name is
    added, which holds the full text of the documents that lose lines and null for the others.
    """
    # One bit per line, in words of 64, so that long documents need no search per line.
    word = F.floor(F.col("pos") / 64).cast("int")
    bits = (recurring_lines(docs, min_documents)
            .groupBy("doc_id", "digest", word.alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits"))
            .groupBy("doc_id", "digest")
            .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("found"),
                 F.max("word").alias("last"))
            .select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"),
                    F.transform(F.sequence(F.lit(0), "last"), lambda i: F.coalesce(
                        F.col("found")[i], F.lit(0).cast("bigint"))).alias("_dropped")))
    joined = docs.join(bits, (docs["doc_id"] == bits["_id"])
                       & (F.xxhash64(docs["text"]) == bits["_digest"]), "left")
    gone = lambda i: F.coalesce(F.getbit(F.get("_dropped", F.floor(i / 64).cast("int")), i % 64) == 1,
                                F.lit(False))
    text = F.when(F.col("_dropped").isNull(), docs["text"]).otherwise(
        F.array_join(F.filter(F.split(docs["text"], "\n"), lambda line, i: ~gone(i)), "\n"))
    full = [F.when(F.col("_dropped").isNotNull(), docs["text"]).alias(whole)] if whole else []
    return joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns], *full)
