"""Benchmark passages in documents, also edited ones.

Comparing every window of a corpus with every benchmark item by edit distance is out of
reach.  The CGK embedding turns edits into plain differences: a walk over a text writes down
the word it stands on at every step, and a random bit of that word and step says whether it
moves on.  Two walks that an edit has put out of step soon fall into step again, since they
then stand on different words and move at random.

So windows that begin at each word of an item and of a document are embedded by the same
walk, and a few sampled steps of it are their key (bit-sampling).  Windows are as long as the
item, up to a length within which few edits fall.  Each further walk finds passages that the
others missed; how many a class of item lengths needs is measured on made-up passages, until
the stated recall is reached.  Where keys agree, the exact edit distance in words decides.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodock.llm.batches import small_batches

MAX_EDITS = 0.2  # per word of the item, rounded down
RECALL = 0.95  # of passages with as many edits as are allowed, for each kind of edit
LENGTHS = (5, 10, 20, 40, 80, 160)  # least words of each class of items
MAX_STEPS = 16  # of a walk, which moves on at every second one
SAMPLES = 4  # steps whose words make a key
MIN_PLACES = 3  # different ones among them; a walk that stood still says little
MIN_REMOVAL_WORDS = 8  # shorter items occur in ordinary text by chance
ITEMS_PER_PASS = 20_000  # bounds what is sent to the executors; further items take more passes
_WORDS = re.compile(r"\w+")
_UNSPACED = re.compile("[\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _words(text: str) -> list[str]:
    """Words in lower case; Chinese and Japanese characters are words of their own."""
    text = text.lower()
    return _WORDS.findall(text if text.isascii() else _UNSPACED.sub(r" \g<0> ", text))


def _runs(tokens: np.ndarray, words: int) -> np.ndarray:
    """A hash of the ``words`` tokens from each position on."""
    count = max(0, len(tokens) - words + 1)
    value = np.zeros(count, np.uint64)
    for i in range(words):
        value = (value + tokens[i:i + count].astype(np.uint64)) * _FACTOR
        value ^= value >> np.uint64(29)
    return value


def _walk_keys(tokens: np.ndarray, steps: int, walk: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows with a key begin, and their keys.

    Windows whose first or a sampled word is unknown (0), or lies behind the end, have none.
    """
    begins = np.flatnonzero(tokens)
    sampled = np.sort(np.random.default_rng((steps, walk)).choice(steps, SAMPLES, replace=False)).tolist()
    tokens = np.concatenate((tokens, np.zeros(steps, tokens.dtype)))
    moves = (tokens.astype(np.uint64) + np.uint64(1 + (walk << 32))) * _FACTOR
    moves = (moves ^ moves >> np.uint64(32)) * _FACTOR
    moves = (moves >> np.uint64(32)).astype(np.int64)
    at, last, n = begins.copy(), -1, len(begins)
    key, places, known = np.zeros(n, np.uint64), np.zeros(n, np.int8), np.ones(n, bool)
    for step in range(sampled[-1] + 1):
        if step in sampled:
            word = tokens[at]
            key = (key + word.astype(np.uint64)) * _FACTOR
            key ^= key >> np.uint64(29)
            known &= word != 0
            places += at != last
            last = at.copy()
        at += moves[at] >> step & 1
    known &= places >= MIN_PLACES
    return begins[known], key[known]


def _steps(length: int) -> int:
    return min(length, MAX_STEPS)


@lru_cache
def walks_needed(length: int, trials: int = 300) -> int:
    """How many walks find ``RECALL`` of the passages with the most edits allowed.

    Measured on random items of ``length`` words with words deleted, inserted or replaced.
    """
    rng = np.random.default_rng(length)
    sides: tuple[list, list] = [], []
    for trial in range(3 * trials):
        item = rng.integers(1, 1 << 30, length)
        places = rng.choice(length, int(length * MAX_EDITS), replace=False)
        other = rng.integers(1, 1 << 30, len(places))
        passage = np.delete(item, places) if trial < trials else np.insert(item, places, other)
        if trial >= 2 * trials:
            passage = item.copy()
            passage[places] = other
        for side, text in zip(sides, (item, np.concatenate((passage, rng.integers(1, 1 << 30, MAX_STEPS))))):
            side.append(np.concatenate((text, np.zeros(MAX_STEPS, np.int64))))
    texts = [np.concatenate(side) for side in sides]
    owner = [np.repeat(np.arange(3 * trials), [len(t) for t in side]) for side in sides]
    found = np.zeros(3 * trials, bool)
    for walk in count():
        (item, keys), (_, others) = (
            (side[at], keys ^ side[at].astype(np.uint64))
            for side, (at, keys) in zip(owner, (_walk_keys(t, _steps(length), walk) for t in texts)))
        found[item[np.isin(keys, others)]] = True
        if found.reshape(3, trials).mean(axis=1).min() >= RECALL:
            return walk + 1


def _edits(item: np.ndarray, text: np.ndarray, most: int, anywhere: bool) -> np.ndarray:
    """Least word edits between ``item`` and a part of ``text``, for each end of the part.

    The part begins with ``text`` or ``anywhere`` in it.  If all exceed ``most``, so do the
    values returned, but they may be too low.
    """
    steps = np.arange(len(text) + 1)
    row = np.zeros_like(steps) if anywhere else steps
    for i, word in enumerate(item, 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        # Insertions: the least value to the left plus the distance from it.
        row = np.minimum.accumulate(np.concatenate(([i], best)) - steps) + steps
        if row.min() > most:
            break
    return row


class _Index:
    """The benchmark items of one pass."""

    def __init__(self, items: list[tuple[int, str]]):
        self.words: dict[str, int] = {}
        self.items: list[tuple[int, np.ndarray]] = []
        most, tables = [], defaultdict(list)
        for item_id, text in items:
            tokens = np.array([self.words.setdefault(w, len(self.words) + 1) for w in _words(text)], np.int32)
            if not len(tokens):
                continue
            edits = int(len(tokens) * MAX_EDITS)
            if edits:
                length = max(n for n in LENGTHS if n <= len(tokens))
                searches = [(_steps(length), walk) for walk in range(walks_needed(length))]
            else:  # whole items, without a walk
                searches = [(len(tokens), None)]
            for search in searches:
                places, keys = self.keys(tokens, *search)
                tables[search].append((keys, np.full(len(places), len(self.items)), places))
            self.items.append((item_id, tokens))
            most.append(edits)
        self.most = np.array(most, np.int64)
        self.tables = []
        for search, parts in tables.items():
            keys, item, place = (np.concatenate(p) for p in zip(*parts))
            if len(keys):
                order = np.argsort(keys, kind="stable")
                self.tables.append((search, item[order], place[order],
                                    *np.unique(keys[order], return_index=True, return_counts=True)))

    @staticmethod
    def keys(tokens: np.ndarray, size: int, walk: int | None) -> tuple[np.ndarray, np.ndarray]:
        if walk is not None:
            return _walk_keys(tokens, size, walk)
        known = np.concatenate(([0], np.cumsum(tokens != 0)))
        at = np.flatnonzero(known[size:] - known[:-size] == size)
        return at, _runs(tokens, size)[at]

    def candidates(self, tokens: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text number, item, and the first and last word at which a passage may begin."""
        groups, starts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for search, items, places, keys, first, times in self.tables:
            at, values = self.keys(tokens, *search)
            key = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
            hit = keys[key] == values
            at, key = at[hit], key[hit]
            # One row per window of an item and place in the texts that agree.
            size = times[key]
            row = np.repeat(first[key] - np.cumsum(size) + size, size) + np.arange(size.sum())
            at = np.repeat(at, size)
            groups.append((np.searchsorted(begins, at, "right") - 1) * len(self.items) + items[row])
            starts.append(at - places[row])
        group, start = np.concatenate(groups), np.concatenate(starts)
        if not len(group):
            return
        order = np.lexsort((start, group))
        group, start = group[order], start[order]
        most = self.most[group % len(self.items)]
        low, high = start - most, start + most
        # Ranges that overlap are searched as one.
        new = np.concatenate(([True], (group[1:] != group[:-1]) | (low[1:] > high[:-1])))
        ends = np.concatenate((np.flatnonzero(new)[1:], [len(new)])) - 1
        for g, a, b in zip(group[new].tolist(), low[new].tolist(), high[ends].tolist()):
            yield *divmod(g, len(self.items)), a, b

    def matches(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int, int]]:
        """Per text and item found: text number, item, words, edits, first word, last word + 1."""
        # Texts are read as one sequence, each followed by a foreign word.
        parts, begins = [np.zeros(0, np.int32)], [0]
        for text in texts:
            words = _words(text)
            parts += [np.fromiter(map(self.words.get, words, repeat(0)), np.int32, len(words)), np.zeros(1, np.int32)]
            begins.append(begins[-1] + len(words) + 1)
        tokens = np.concatenate(parts)
        best: dict[tuple[int, int], tuple] = {}
        for doc, n, low, high in self.candidates(tokens, np.array(begins)):
            item_id, item = self.items[n]
            most, begin = int(self.most[n]), begins[doc]
            low = max(low, begin)
            text = tokens[low:min(high + len(item) + most, begins[doc + 1] - 1)]
            # Read backwards, parts end where passages begin; the first of the best is taken.
            edits = _edits(item[::-1], text[::-1], most, anywhere=True)[::-1]
            if edits.min() <= most:
                first = int(edits.argmin())
                length = int(_edits(item, text[first:first + len(item) + most], most, anywhere=False).argmin())
                first += low - begin
                row = (int(edits.min()), first, first + length, len(item))
                best[doc, item_id] = min(best.get((doc, item_id), row), row)
        for (doc, item_id), (edits, first, end, size) in best.items():
            yield doc, item_id, size, edits, first, end


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The usable items, as many at a time as one index takes."""
    items = []
    usable = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    for row in usable.orderBy("item_id", "text").toLocalIterator():
        items.append((row.item_id, row.text))
        if len(items) == ITEMS_PER_PASS:
            yield items
            items = []
    if items:
        yield items


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the items of ``benchmark`` (``item_id``, ``text``) that documents contain.

    A document contains an item if a passage of it is at most one word edit per five words of
    the item away; letter case, punctuation and white space don't count.  Returns the best
    passage found per document and item: ``doc_id``, ``item_id``, ``item_words``, ``edits``,
    ``first_word`` and ``end_word`` (counted from 0, the end not included).  No other passage
    is returned; of those with as many edits as allowed, ``RECALL`` is found, of copies all.

    Items of fewer than five words are thus matched exactly.  Chinese and Japanese characters
    count as words.  Null texts, null ids of items, and items without a word match nothing.
    Repeated items count once, repeated documents give a row each, other columns are ignored,
    and no items or documents give no rows.  Documents are never shuffled.
    """
    spark = docs.sparkSession
    small_batches(spark)
    schema = ("doc_id bigint, item_id bigint, item_words int, edits int, first_word int, end_word int")

    def search(items: list[tuple[int, str]]) -> DataFrame:
        index = spark.sparkContext.broadcast(_Index(items))

        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                ids = batch["doc_id"].to_list()
                rows = [(ids[doc], *rest) for doc, *rest in index.value.matches(batch["text"].to_list())]
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])

        return docs.select("doc_id", "text").where("text is not null").mapInPandas(scan, schema)

    found = None
    for items in _passes(benchmark):
        found = search(items) if found is None else found.union(search(items))
    return search([]) if found is None else found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_REMOVAL_WORDS) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item of ``min_words`` or more.

    Shorter items, a single word for instance, would take ordinary documents along.  Each row is
    judged by its own text, so null and repeated ids don't matter; null and empty texts stay.
    """
    spark = docs.sparkSession
    small_batches(spark)

    def clean(items: list[tuple[int, str]]) -> Callable:
        index = spark.sparkContext.broadcast(_Index(items))

        @F.pandas_udf("boolean")
        def is_clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in texts:
                keep = np.ones(len(batch), bool)
                keep[[doc for doc, *_ in index.value.matches(batch.to_list())]] = False
                yield pd.Series(keep)

        return is_clean

    for items in _passes(benchmark):
        if items := [(i, text) for i, text in items if len(_words(text)) >= min_words]:
            docs = docs.where(clean(items)(F.coalesce("text", F.lit(""))))
    return docs
