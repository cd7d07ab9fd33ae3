"""Byte-pair encoding and decoding of whole documents with a word lexicon.

Most of a corpus is made of few words.  The frequent ones are encoded once and compiled into
a lexicon: a minimal acyclic transducer whose states are shared between words with equal
endings and whose transitions add up to the word's number in a list of encodings.  It is one
flat file that each executor fetches once and its Python workers map into memory.  Words
outside it are merged exactly, pair by pair, so the lexicon changes the speed and never the
result.

Encodings equal those of the ``tokenizers`` library for byte-level BPE files without
normaliser, special tokens in a text included.
"""

from __future__ import annotations

import json
import mmap
import os
import re
import struct
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velodock.llm.batches import small_batches
from velodock.session import new_work_dir, shared_root

LEXICON_WORDS = 200_000
_MEMO_ENTRIES = 300_000  # per generation; bounds what a Python worker remembers
_MEMO_LENGTH = 64  # characters; longer strings are neither remembered nor put in the lexicon
_COUNTED_CHARACTERS = 16_000_000  # of texts whose strings are counted at a time
_LONG_WORD = 200  # bytes from which finding the best pair anew after each merge takes too long
_SPACE = r"\t-\r \x85\xa0  -     　"
# How byte-level BPE cuts a text into words before merging.
_WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + _SPACE + r"\p{L}\p{N}]+"
    r"|[" + _SPACE + r"]+(?![^" + _SPACE + r"])|[" + _SPACE + r"]+")
_TWO_SPACES = re.compile(r"\s\s")
_SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")


def _byte_names() -> dict[str, int]:
    """The printable character by which vocabulary files write each byte."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@dataclass
class Vocabulary:
    """A byte-level BPE vocabulary: merges by pair of ids, and the bytes of every id."""

    merges: dict[tuple[int, int], int]  # rank of a pair
    joined: list[int]  # id that the merge of a rank gives
    pieces: dict[int, bytes]
    byte_ids: list[int]
    special: dict[str, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        names, vocab = _byte_names(), spec["model"]["vocab"]
        pairs = [p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]]
        merges = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        joined = [vocab[a + b] for a, b in pairs]
        pieces = {i: bytes(names[c] for c in word) for word, i in vocab.items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pieces.update({i: text.encode() for text, i in special.items()})
        by_byte = {names[w]: i for w, i in vocab.items() if len(w) == 1}
        return cls(merges, joined, pieces, [by_byte[b] for b in range(256)], special)

    def merge(self, word: bytes) -> list[int]:
        """Encode a word by joining its best-ranked pair until none is left."""
        ids = [self.byte_ids[b] for b in word]
        if len(ids) > _LONG_WORD:
            return self._merge_long(ids)
        rank, joined, none = self.merges.get, self.joined, len(self.joined)
        ranks = [rank(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            ids[i:i + 2] = new, = joined[best],
            del ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], new), none)
            if i < len(ranks):
                ranks[i] = rank((new, ids[i + 1]), none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same for any length: pairs wait in a heap, and ids are linked to their neighbours.

        Merged ids become -1; a pair in the heap that has changed meanwhile is passed over.
        """
        n, rank = len(ids), self.merges.get
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        waiting = [r * n + i for i, pair in enumerate(zip(ids, ids[1:])) if (r := rank(pair)) is not None]
        heapify(waiting)
        while waiting:
            best, i = divmod(heappop(waiting), n)
            j = after[i]
            if j == n or rank((ids[i], ids[j])) != best:
                continue
            ids[i], ids[j] = self.joined[best], -1
            after[i] = j = after[j]
            if j < n:
                before[j] = i
                if (r := rank((ids[i], ids[j]))) is not None:
                    heappush(waiting, r * n + i)
            if (h := before[i]) >= 0 and (r := rank((ids[h], ids[i]))) is not None:
                heappush(waiting, r * n + h)
        return [i for i in ids if i >= 0]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def compile_lexicon(words: dict[bytes, list[int]]) -> bytes:
    """Compile words and their ids into one flat minimal transducer.

    Words are added in order; as soon as no later word can extend a state, it is replaced by
    an equal one if there is one, which shares endings.  Layout, all little-endian uint32:
    numbers of states, arcs, words and ids; first arc of each state (one more than states);
    whether a state ends a word; per arc its target and added number; first id of each word
    (one more than words); ids.  The byte of each arc follows, one byte each, padded to four.
    """
    finished: dict[tuple, int] = {}
    states: list[tuple[bool, tuple, int]] = []  # ends a word, arcs (byte, target), words below

    def freeze(node: list) -> int:
        key = node[0], tuple(node[1])
        if key not in finished:
            finished[key] = len(states)
            states.append((*key, node[0] + sum(states[t][2] for _, t in key[1])))
        return finished[key]

    order = sorted(words)
    path: list[list] = [[False, []]]
    last = b""
    for word in [*order, b""]:
        same = len(os.path.commonprefix([last, word]))
        while len(path) > same + 1:
            node = path.pop()
            path[-1][1].append((last[len(path) - 1], freeze(node)))
        path += [[False, []] for _ in word[same:]]
        if word:
            path[-1][0] = True
        last = word
    root = freeze(path[0])

    first, arcs = [0], []
    for ends, out, _ in states:
        number = int(ends)
        for byte, target in out:
            arcs.append((byte, target, number))
            number += states[target][2]
        first.append(len(arcs))
    encoded = [words[w] for w in order]
    starts = np.concatenate(([0], np.cumsum([len(e) for e in encoded], dtype=np.int64)))
    labels, *columns = np.array(arcs, np.int64).reshape(-1, 3).T
    flat = [[len(states), len(arcs), len(order), int(starts[-1]), root], first,
            [s[0] for s in states], *columns, starts, [i for e in encoded for i in e]]
    return b"".join(np.asarray(x, "<u4").tobytes() for x in flat) \
        + labels.astype(np.uint8).tobytes() + bytes(-len(labels) % 4)


class Lexicon:
    """Looks words up in a compiled lexicon, in place."""

    def __init__(self, data: bytes | mmap.mmap):
        view = memoryview(data).cast("I")
        n_states, n_arcs, n_words, n_ids, self.root = view[:5]
        at = 5
        parts = []
        for size in (n_states + 1, n_states, n_arcs, n_arcs, n_words + 1, n_ids):
            parts.append(view[at:at + size])
            at += size
        self.first, self.ends, self.target, self.add, self.starts, self.ids = parts
        self.data, self.labels = data, 4 * at

    @classmethod
    def open(cls, path: str) -> Lexicon:
        with open(path, "rb") as f:
            return cls(mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ))

    def find(self, word: bytes) -> bytes | None:
        """The packed ids of a word, or None if the lexicon does not hold it."""
        state, number = self.root, 0
        first, target, add = self.first, self.target, self.add
        search, labels = self.data.find, self.labels
        for i in range(len(word)):
            arc = search(word[i:i + 1], labels + first[state], labels + first[state + 1]) - labels
            if arc < 0:
                return None
            number += add[arc]
            state = target[arc]
        if not self.ends[state]:
            return None
        return self.ids[self.starts[number]:self.starts[number + 1]].tobytes()


class _Memo(dict):
    """A dict that computes missing values and forgets those not used for a generation."""

    def __init__(self, compute):
        super().__init__()
        self.compute, self.older = compute, {}

    def __missing__(self, key):
        if len(key) > _MEMO_LENGTH:
            return self.compute(key)
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= _MEMO_ENTRIES:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class Encoder:
    """Encodes texts to packed ids: little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None = None):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.words = _Memo(self._word)
        self.chunks = _Memo(self._chunk)
        self.spaced = _Memo(self._spaced)
        names = sorted(vocabulary.special, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None

    def _word(self, word: str) -> bytes:
        raw = word.encode()
        found = self.lexicon.find(raw) if self.lexicon else None
        return _packed(self.vocabulary.merge(raw)) if found is None else found

    def _spaced(self, chunk: str) -> bytes:
        return self._word(" " + chunk) if chunk.isalpha() else self._chunk(" " + chunk)

    def _chunk(self, chunk: str) -> bytes:
        return b"".join(map(self.words.__getitem__, _WORDS.findall(chunk)))

    def _plain(self, text: str) -> bytes:
        """Words never reach over a single space between two visible characters, so what
        lies between such spaces is encoded, and remembered, on its own."""
        if _TWO_SPACES.search(text):
            return b"".join(map(self.chunks.__getitem__, _SAFE_CUT.split(text)))
        head, *rest = text.split(" ")
        return self.chunks[head] + b"".join(map(self.spaced.__getitem__, rest))

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.special is None or not self.special.search(text):
            return self._plain(text)
        return b"".join(
            _packed([self.vocabulary.special[part]]) if i % 2 else self._plain(part)
            for i, part in enumerate(self.special.split(text)))


def frequent_words(docs: DataFrame, limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent space-separated strings of all documents, ``limit`` at most.

    Strings are taken by classes of similar frequency, so only those taken reach the driver.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        read = 0

        def tables() -> Iterator[pd.DataFrame]:
            short = {word: n for word, n in counts.items() if 0 < len(word) <= _MEMO_LENGTH}
            counts.clear()
            if short:
                yield pd.DataFrame({"word": list(short), "n": list(short.values())})

        for batch in batches:
            for text in batch["text"]:
                counts.update(text.split(" "))
                read += len(text)
                if len(counts) > _MEMO_ENTRIES or read > _COUNTED_CHARACTERS:
                    yield from tables()
                    read = 0
        yield from tables()

    counted = docs.select("text").where("text is not null").mapInPandas(count, "word string, n bigint")
    shared_root(docs.sparkSession)
    words = (counted.groupBy("word").agg(F.sum("n").alias("n"))
             .where("n > 1").select("word", F.floor(F.log2("n") * 8).alias("level")).checkpoint())
    least = taken = 0
    for level, size in sorted(words.groupBy("level").count().collect(), reverse=True):
        taken += size
        if taken > limit:
            least = level + 1
            break
    return [r.word for r in words.where(F.col("level") >= least).select("word").collect()]


def build_lexicon(docs: DataFrame, vocabulary: Vocabulary, limit: int = LEXICON_WORDS) -> str:
    """Compile the frequent words of ``docs``, share the file, and return its name.

    The file is written to the session's shared folder; executors, later ones too, fetch it
    when they run their first task.
    """
    spark = docs.sparkSession
    words = {w.encode() for text in frequent_words(docs, limit) for w in _WORDS.findall(" " + text)}
    data = compile_lexicon({w: vocabulary.merge(w) for w in words})
    name = f"lexicon-{uuid.uuid4().hex}"
    path = f"{new_work_dir(spark, 'lexicon')}/{name}"
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = where.getFileSystem(spark._jsc.hadoopConfiguration()).create(where)
    out.write(bytearray(data))
    out.close()
    spark.sparkContext.addFile(path)
    return name


_ENCODERS: dict[str, Encoder] = {}  # of this Python worker, so that tasks share its memo


def _encoder(key: str, vocabulary: Vocabulary, lexicon: str | None) -> Encoder:
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(vocabulary, Lexicon.open(SparkFiles.get(lexicon)) if lexicon else None)
    return _ENCODERS[key]


class Codec:
    """Encodes and decodes columns with one vocabulary and, for speed, one lexicon."""

    def __init__(self, spark: SparkSession, tokenizer_path: str | None = None,
                 lexicon_of: DataFrame | None = None):
        """``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
        small_batches(spark)
        path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        vocabulary = Vocabulary.load(path)
        name = build_lexicon(lexicon_of, vocabulary) if lexicon_of is not None else None
        shared = spark.sparkContext.broadcast(vocabulary)
        key = uuid.uuid4().hex

        def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encoder = _encoder(key, shared.value, name)
            for batch in texts:
                yield batch.map(encoder.encode)

        def read(ids: bytes) -> str:
            pieces = shared.value.pieces
            return b"".join(map(pieces.__getitem__, memoryview(ids).cast("I").tolist())) \
                .decode("utf-8", "replace")

        def decode(packed: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in packed:
                yield batch.map(read)

        def round_trip(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for ids in encode(texts):
                yield pd.DataFrame({"ids": ids, "decoded": ids.map(read)})

        self.encode = F.pandas_udf(encode, "binary")
        self.decode = F.pandas_udf(decode, "string")
        # Both in one Python worker: two a task would each come to hold an encoder's memory.
        self.round_trip = F.pandas_udf(round_trip, "ids binary, decoded string")


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode every text of ``docs``, and decode it again.

    Returns one row per row of ``docs``: ``doc_id``, ``n_tokens``, ``ids`` (binary, the ids as
    little-endian unsigned 32-bit integers, the usual form of token files) and ``decoded``,
    the text read back from them.  Null and empty texts have no ids and decode to an empty
    text.  Repeated rows are encoded alike and other columns are ignored.
    """
    codec = Codec(docs.sparkSession, tokenizer_path, docs)
    encoded = docs.select("doc_id", codec.round_trip(F.coalesce("text", F.lit(""))).alias("c"))
    return encoded.select("doc_id", (F.octet_length("c.ids") / 4).cast("bigint").alias("n_tokens"),
                          "c.ids", "c.decoded")


def token_ids(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of every document, as ``encode_documents`` has them."""
    codec = Codec(docs.sparkSession, tokenizer_path, docs)
    encoded = docs.select("doc_id", codec.encode(F.coalesce("text", F.lit(""))).alias("ids"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


def token_lengths(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens``, the encoded length, of every document."""
    codec = Codec(docs.sparkSession, tokenizer_path, docs)
    ids = codec.encode(F.coalesce("text", F.lit("")))
    return docs.select("doc_id", (F.octet_length(ids) / 4).cast("bigint").alias("n_tokens"))
