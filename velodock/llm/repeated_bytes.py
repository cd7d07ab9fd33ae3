"""Removal of byte passages that occur earlier in a corpus.

Two suffixes of the corpus repeat a passage if they begin with the same ``length`` bytes.  To find
them, suffixes are sorted in small shards only.  The shards' Burrows-Wheeler transforms are then
merged: an interleave of the shards that is right for the first h bytes of all suffixes gives the
one for h + 1 bytes, by reading the transforms in its order.  Where two neighbours part in pass h,
they have h bytes in common, so the passes also give the common prefixes, and after ``length``
passes the intervals of suffixes that repeat each other.

A corpus has too many suffixes for one merge, and most repeat nothing.  So every window of
``length`` bytes picks an anchor in it, the 32 bytes with the smallest hash.  Equal windows pick
equal anchors, so only windows with the same anchor have to meet.  Neighbouring windows mostly share
their anchor, and travel together as one piece of text.  Anchors that occur once are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodock.llm.batches import small_batches
from velodock.session import shared_root, stored

LENGTH = 100
STEP = 4  # bytes by which a pass refines the order; divides the length
_GRAM = 32  # bytes of an anchor
_SLAB = 1 << 20  # windows searched for anchors at a time
_MANY = 2000  # different pieces of one key beyond which they are cut and keyed anew
_MERGED = 2000  # pieces merged at a time, at least
_NO_ID = (1 << 63) - 1

_BYTE_HASH = np.random.default_rng(16).integers(0, 1 << 64, 256, dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((2 << 20) - 1)


def anchored_windows(text: bytes, length: int = LENGTH) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of neighbouring windows with one anchor.

    Yields arrays: first start, number of windows, the anchor's place and hash, and a hash of the
    run's text.
    """
    data = np.frombuffer(text, np.uint8)
    for first in range(0, len(data) - length + 1, _SLAB):
        part = data[first:first + _SLAB + length - 1]
        gram, width = _BYTE_HASH[part], 1
        while width < _GRAM:
            gram = gram[:-width] * _MIX + gram[width:]
            gram ^= gram >> np.uint64(29)
            width *= 2
        # The smallest hash of each window, and with it the leftmost place that has it.
        least = gram & ~_PLACE | np.arange(len(gram), dtype=np.uint64)
        choices, width = length - _GRAM + 1, 1
        while 2 * width <= choices:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < choices:
            least = np.minimum(least[:width - choices], least[choices - width:])
        starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        place = (least[starts] & _PLACE).astype(np.int64)
        windows = np.diff(starts, append=len(least))
        last = starts + windows + length - 1 - _GRAM
        content = windows.astype(np.uint64)
        for after in range(0, 2 * length, _GRAM):  # grams that cover the text together
            content = (content + gram[np.minimum(starts + after, last)]) * _MIX
            content ^= content >> np.uint64(32)
        yield starts + first, windows, place + first, gram[place].view(np.int64), content.view(np.int64)


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    """One row per run of windows with one anchor; ``before`` is the anchor's distance from the start."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, rows = [], []
            for i, text in enumerate(batch["text"]):
                for run in anchored_windows(memoryview(text.as_buffer()), length):
                    runs.append(run)
                    rows.append(np.full(len(run[0]), i))
            if runs:
                start, windows, place, key, content = map(np.concatenate, zip(*runs))
                row = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(content), batch["doc"].take(row), batch["digest"].take(row), pa.array(start),
                     pa.array(windows, pa.int32()), pa.array(place - start, pa.int32())],
                    names=["key", "content", "doc", "digest", "start", "windows", "before"])

    return docs.where(F.length("text") >= length).mapInArrow(
        find, "key bigint, content bigint, doc bigint, digest bigint, start bigint, windows int, before int")


def _cut(pieces: DataFrame, span: int, length: int) -> DataFrame:
    """Cut pieces so that windows of a piece have all their anchors within ``span`` places.

    All windows of such a piece share ``length - span + 1`` bytes, whose hash is the new key.
    """
    after = F.col("before") - F.col("windows") + 1
    cuts = F.sequence(F.floor(after / span), F.floor(F.col("before") / span))
    top = F.least("before", F.col("cut") * span + span - 1).cast("int")
    low = F.greatest(after, F.col("cut") * span).cast("int")
    skip = (F.col("before") - F.col("top")).cast("int")
    shared = F.col("top") - F.col("cut") * span  # where the shared bytes begin in the new piece
    return (pieces.withColumn("cut", F.explode(cuts)).withColumn("top", top).withColumn("low", low)
            .select("doc", "digest", (F.col("start") + skip).alias("start"), (F.col("top") - F.col("low") + 1).alias("windows"),
                    F.col("top").alias("before"), shared.alias("shared"), "cut", "key",
                    F.col("text").substr(skip + 1, F.col("top") - F.col("low") + length).alias("text"))
            .withColumn("key", F.xxhash64("key", "cut", F.col("text").substr(
                (F.col("shared") + 1).cast("int"), F.lit(length - span + 1))))
            .select("key", "text", "doc", "digest", "start", "windows", "before"))


def _different(pieces: DataFrame, text: str = "text") -> DataFrame:
    """The first piece of each text, which ``text`` holds or stands for."""
    place = F.struct("doc", "digest", "start", "windows", "before")
    return pieces.groupBy("key", text).agg(F.min(place).alias("first")).select("key", text, "first.*")


def _heads(texts: np.ndarray, width: int) -> np.ndarray:
    """The first 2, 4 or 8 bytes from every place as a number, with zeros behind an end."""
    head, done = texts.astype(np.uint64), 1
    while done < width:
        tail = np.concatenate([head[done:], np.zeros(done, np.uint64)])[:len(head)]
        tail[head & np.uint64(255) == 0] = 0
        head = head << np.uint64(8 * done) | tail
        done *= 2
    return head


def transform(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of texts that each end in a 0, and the suffixes' places in order.

    The transform has the ``STEP`` bytes before each suffix.  Ends differ from each other, the first
    being the smallest.
    """
    head, width = _heads(texts, 8), 8
    order = np.argsort(head, kind="stable")
    head = head[order]
    apart = np.concatenate([[True], head[1:] != head[:-1]]) | (head & np.uint64(255) == 0)
    rank, places = np.empty(len(texts), np.int64), np.arange(len(texts))
    while True:
        rank[order] = np.maximum.accumulate(np.where(apart, places, 0))
        tied = np.flatnonzero(~apart | ~np.append(apart[1:], True))
        if not len(tied):
            return _heads(texts, STEP)[order - STEP].astype(np.uint32), order
        suffix = order[tied]
        key = rank[suffix] * len(texts) + rank[suffix + width]
        by = np.argsort(key, kind="stable")
        order[tied], key = suffix[by], key[by]
        apart[tied[1:]] |= key[1:] != key[:-1]
        width *= 2


def merge(transforms: list[np.ndarray], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Merge Burrows-Wheeler transforms by refining their interleave, ``STEP`` bytes a pass.

    Returns the transform that each suffix comes from, in the order of the suffixes' first
    ``length`` bytes, and how many whole steps of bytes each has in common with the one before.
    """
    grams, read = np.unique(np.concatenate(transforms), return_inverse=True)
    read = read.astype(np.uint16 if len(grams) <= 1 << 16 else np.uint32)
    source = np.repeat(np.arange(len(transforms), dtype=np.uint8 if len(transforms) <= 256 else np.uint32),
                       [len(t) for t in transforms])
    order = np.argsort(read, kind="stable")
    begins = read[order]
    # Suffixes that end within a step differ from all others, and keep the order of the transforms.
    short = np.flatnonzero(grams[begins] & 255 == 0)
    short_source = source[order[short]]
    parts = np.concatenate([[True], begins[1:] != begins[:-1]])
    parts[short] = True
    steps = length // STEP
    common = np.zeros(len(read), np.int32)
    block = np.zeros(len(read), np.int32)
    previous = np.empty_like(read)
    for _ in range(steps):
        previous[np.argsort(source, kind="stable")] = read
        order = np.argsort(previous, kind="stable")
        source, block = source[order], block[order]
        source[short] = short_source
        new = parts.copy()
        new[1:] |= block[1:] != block[:-1]
        common += ~new
        block = np.cumsum(new, dtype=np.int32)
    return source, common


def first_windows(pieces: pa.Table, length: int = LENGTH) -> pa.RecordBatch:
    """Runs of windows that occur nowhere earlier in ``pieces``: ``doc``, ``digest``, ``start``, ``windows``."""
    doc, digest, start = (pieces[c].to_numpy() for c in ("doc", "digest", "start"))
    texts = pieces["text"].to_pylist()
    shards = max(2, len(texts) // 500)
    size = np.array([len(t) + 1 for t in texts])
    begins = np.cumsum(size) - size
    transforms, places = [], []
    for first in range(shards):  # neighbours are alike, and sorting is easier without them
        # UTF-8 has no byte 255, so bytes can make room for an end of 0.
        shard = np.frombuffer(b"\xff".join([*texts[first::shards], b""]), np.uint8) + np.uint8(1)
        read, order = transform(shard)
        transforms.append(read)
        own = size[first::shards]
        places.append(order + np.repeat(begins[first::shards] - np.cumsum(own) + own, own)[order])
    source, common = merge(transforms, length)
    place = np.empty(len(source), np.int64)
    place[np.argsort(source, kind="stable")] = np.concatenate(places)

    text = np.searchsorted(begins, place, side="right") - 1
    offset = place - begins[text]
    number = np.empty(len(doc), np.int64)  # of the document, in order
    order = np.lexsort((digest, doc))
    number[order] = np.cumsum(np.concatenate([[0], (np.diff(doc[order]) != 0) | (np.diff(digest[order]) != 0)]))
    at = number[text] << 40 | start[text] + offset
    groups = np.flatnonzero(common < length // STEP)
    earliest = np.repeat(np.minimum.reduceat(at, groups), np.diff(groups, append=len(at)))
    kept = np.sort(place[(at == earliest) & (offset + length < size[text])])
    runs = np.flatnonzero(np.diff(kept, prepend=-2) != 1)
    text = np.searchsorted(begins, kept[runs], side="right") - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[text]), pa.array(digest[text]), pa.array(start[text] + kept[runs] - begins[text]),
         pa.array(np.diff(runs, append=len(kept)), pa.int32())], names=["doc", "digest", "start", "windows"])


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by key, in tables that hold all rows of their keys."""
    read: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        keys = batch["key"].to_numpy()
        if rows >= _MERGED and len(keys):
            last = read[-1]["key"][-1].as_py()
            more = int(np.searchsorted(keys, last, side="right"))
            if more < len(keys):
                yield pa.Table.from_batches([*read, batch.slice(0, more)])
                read, rows, batch = [], 0, batch.slice(more)
        if len(batch):
            read.append(batch)
            rows += len(batch)
    if read:
        yield pa.Table.from_batches(read)


def _merged(pieces: DataFrame, length: int) -> DataFrame:
    """The windows of ``pieces`` that occur nowhere earlier."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_keys(batches):
            key = table["key"].to_numpy()
            same = np.concatenate([[False], key[1:] == key[:-1], [False]])
            met = pa.array(same[1:] | same[:-1])
            # A text that is alone with its key has nothing to be compared with.
            yield from table.filter(pc.invert(met)).select(["doc", "digest", "start", "windows"]).to_batches()
            if (several := table.filter(met)).num_rows:
                yield first_windows(several, length)

    return (pieces.repartition("key").sortWithinPartitions("key")
            .select("key", "text", "doc", "digest", "start", "windows")
            .mapInArrow(compare, "doc bigint, digest bigint, start bigint, windows int"))


def _identified(docs: DataFrame) -> DataFrame:
    text = F.coalesce(docs["text"], F.lit("")).cast("binary")
    return docs.select(docs["doc_id"], F.coalesce(docs["doc_id"].cast("bigint"), F.lit(_NO_ID)).alias("doc"),
                       F.xxhash64(text).alias("digest"), text.alias("text"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove each byte covered by ``length`` bytes that also start earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or before in the same document.  Texts are
    taken as UTF-8 bytes; matches lie within documents, may overlap, and are judged on the input.
    Returns per row of ``docs``: ``doc_id``, ``text`` (what is left, as bytes), ``n_bytes`` and
    ``spans``, the removed ``start`` and ``end`` in order.

    Null texts count as empty.  Documents without an id come last.  Rows with equal id and text
    count as one document; rows with equal id and another text follow each other in a fixed order.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    shared_root(spark)
    small_batches(spark)
    docs = _identified(docs)
    document = ["doc", "digest"]
    anchors = stored(_anchors(docs, length), "anchors")
    # Stored, so that Spark can split the many rows of a frequent key in the join.
    often = stored(anchors.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "often")
    repeated = stored(anchors.join(often, "key"), "repeated")

    # Texts are only fetched for pieces that differ.
    piece = F.col("text").substr((F.col("start") + 1).cast("int"), F.col("windows") + (length - 1))
    pieces = (_different(repeated, "content").join(docs, document)
              .select("key", piece.alias("text"), *document, "start", "windows", "before"))
    found = []
    for span in (10, 1, None):
        pieces = stored(pieces, "pieces")
        many = stored(pieces.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > _MANY).select("key"), "many")
        if span is None or many.isEmpty():
            found.append(_merged(pieces, length))
            break
        found.append(_merged(pieces.join(many, "key", "left_anti"), length))
        pieces = _different(_cut(pieces.join(many, "key", "left_semi"), span, length))
    kept = stored(reduce(DataFrame.unionAll, found), "kept")

    run = lambda first: F.struct("start", "windows", F.lit(first).alias("first"))
    runs = (repeated.select(*document, run(False).alias("run")).unionAll(kept.select(*document, run(True).alias("run")))
            .groupBy(document).agg(F.collect_list("run").alias("runs")))
    return _without(docs.join(runs, document, "left"), length)


def _without(docs: DataFrame, length: int) -> DataFrame:
    """Take out what the windows in ``runs`` cover, less those that occur first."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, starts, ends = [], [], []
            for text, runs in zip(batch["text"].to_pylist(), batch["runs"]):
                covered = _covered(len(text), runs.values, length) if runs.is_valid else np.zeros(0, np.int64)
                starts.append(covered[::2])
                ends.append(covered[1::2])
                kept = [0, *covered.tolist(), len(text)]
                left.append(b"".join(text[a:b] for a, b in zip(kept[::2], kept[1::2])))
            spans = pa.StructArray.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in (starts, ends)],
                                               names=["start", "end"])
            offsets = np.cumsum([0, *map(len, starts)])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(left, pa.binary()), pa.array([len(t) for t in batch["text"].to_pylist()], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)],
                names=["doc_id", "text", "n_bytes", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "runs").mapInArrow(
        remove, f"doc_id {kind}, text binary, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>")


def _covered(size: int, runs: pa.StructArray, length: int) -> np.ndarray:
    """Bounds of what repeated windows cover, start and end by turns."""
    start, windows, first = (runs.field(i).to_numpy(zero_copy_only=False) for i in range(3))

    def marked(which: np.ndarray) -> np.ndarray:
        bounds = np.bincount(start[which], minlength=size + 1) - np.bincount((start + windows)[which], minlength=size + 1)
        return np.cumsum(bounds) > 0

    at = np.diff(marked(~first) & ~marked(first), prepend=False)
    bounds = np.flatnonzero(at)
    starts, ends = bounds[::2], bounds[1::2] + length - 1
    apart = np.concatenate([[True], starts[1:] > ends[:-1]]) if len(starts) else np.zeros(0, bool)
    return np.stack([starts[apart], ends[np.roll(apart, -1)]], axis=1).ravel()
