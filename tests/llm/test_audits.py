"""Repeated passages, filter interactions and term divergence against plain versions.  All texts are made up."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from velodock.llm import repeated_bytes
from velodock.llm.filter_audit import audit_orders, failure_cells
from velodock.llm.repeated_bytes import remove_repeats
from velodock.llm.term_divergence import term_divergence
from velodock.session import setting

RANDOM = Random(8)
WORDS = ["".join(RANDOM.choices("abcdefghijé", k=RANDOM.randint(2, 8))) for _ in range(300)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=n))


def without_repeats(texts: list[bytes], length: int) -> list[tuple]:
    """What is left of each text, and the removed spans."""
    seen, out = set(), []
    for text in texts:
        covered = bytearray(len(text) + 1)
        for i in range(len(text) - length + 1):
            if text[i:i + length] in seen:
                covered[i:i + length] = b"\1" * length
            seen.add(text[i:i + length])
        spans = [m.span() for m in re.finditer(b"\1+", covered)]
        out.append((bytes(b for b, c in zip(text, covered) if not c), len(text), spans))
    return out


@pytest.mark.parametrize("many", [2000, 3])  # with 3, common pieces are cut and keyed anew
def test_repeats_equal_a_plain_version(spark, monkeypatch, many):
    monkeypatch.setattr(repeated_bytes, "_MANY", many)
    notice, article = prose(40), prose(300)
    texts = [None, "", "x" * 99, article, article, notice, "a" * 700, "ab" * 300, prose(30) + notice + notice[:120] + "end"]
    for _ in range(12):
        cut = RANDOM.randrange(len(article))
        texts += [article[:cut] + "!" + article[cut:], prose(20) + notice + prose(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("start", F.lit("clash"))
    rows = remove_repeats(docs.repartition(5)).orderBy("doc_id").collect()
    got = [(bytes(r.text), r.n_bytes, [(s.start, s.end) for s in r.spans]) for r in rows]
    assert got == without_repeats([(t or "").encode() for t in texts], 100)


def test_repeats_with_odd_ids(spark):
    text, other = prose(60), prose(60)
    docs = spark.createDataFrame([(None, text), (None, other), (5, text), (5, text), (5, other + text)], "doc_id int, text string")
    rows = remove_repeats(docs).collect()
    assert remove_repeats(docs.limit(0)).count() == 0 and len(rows) == 5
    # Rows without an id come last, so nothing is left of them; equal rows count as one document.
    assert all(len(r.text) == 0 for r in rows if r.doc_id is None)
    assert sum(len(r.text) for r in rows if r.n_bytes == len(text.encode())) in (0, 2 * len(text.encode()))


def test_filter_orders_equal_a_plain_version(spark):
    texts = [prose(250), prose(250), prose(10), "w " * 300, "ABC " * 300, prose(220) + " #", None, "", "A"]
    docs = [(i, RANDOM.choice([*texts, prose(205)]), RANDOM.choice(["fr", "en", None])) for i in range(60)]
    labels = [(i, RANDOM.choice([0, 1, None]), RANDOM.choice([0, 1])) for i in range(0, 60, 2)]
    quality = {i: q for i, q, _ in labels}
    toxic = {i: t for i, _, t in labels}
    parts, first = defaultdict(list), {}
    for i, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = "".join(letter for letter, failed in zip("ABCDE", [
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            bool(re.search("[#$%&*|]", text)), text in first]) if failed)
        first.setdefault(text, i)
        parts[lang or ""].append((i, set(fails)))
    want, removed_by = {}, Counter()
    for part, rows in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, letter in enumerate(order, 1):
                gone = [i for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                removed_by[part, letter] += len(gone)
                want[part, order, step] = (len(left), len(gone), sum(letter in f for _, f in rows) - len(gone),
                                           sum(f == {letter} for _, f in rows), sum(quality.get(i) == 1 for i in gone),
                                           sum(toxic.get(i) == 1 for i in gone))
    cells = failure_cells(spark.createDataFrame(docs, "doc_id bigint, text string, lang string"),
                          spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))
    rows = audit_orders(cells).collect()
    assert len(rows) == len(want) == len(parts) * 600
    for r in rows:
        assert want[r.part, r.filter_order, r.step] == (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost)
        assert r.shapley == removed_by[r.part, r.filter_order[r.step - 1]]
    assert audit_orders(cells.limit(0)).count() == 0


def test_filter_orders_take_few_tasks_however_many_partitions(spark):
    cells = spark.range(32).selectExpr("'fr' AS part", "CAST(id AS int) AS mask", "0 AS good", "0 AS toxic", "id + 1 AS documents")
    context = spark.sparkContext
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"), \
            setting(spark, "spark.sql.shuffle.partitions", "40"):
        context.setJobGroup("filter orders", "")
        try:
            assert len(audit_orders(cells.repartition(40)).collect()) == 600
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {i for job in tracker.getJobIdsForGroup("filter orders") for i in tracker.getJobInfo(job).stageIds}
    assert sum(info.numTasks for info in map(tracker.getStageInfo, stages) if info) < 500


def divergence(docs, least: int, top: int) -> set:
    documents, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in docs:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang].add(source)
        documents[lang].update(set(terms))
        counts[lang, source].update(terms)
    rows = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(o, sum(abs(own[s][t] - own[o][t]) for t in kept)) for o in sources - {s}]
            terms = [(t, own[s][t] - usual[t]) for t in kept if counts[lang, s][t] and own[s][t] > usual[t]]
            for part, items, last in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                rows |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(items[:last], 1)}
    return rows


def test_term_divergence_equals_a_plain_version(spark):
    docs = [(RANDOM.choice(["fr", "en", None]), RANDOM.choice(["a", "b", "c", None]),
             RANDOM.choice([None, "", "É é 12", prose(30).upper(), prose(50)])) for _ in range(80)] + [("xx", "only", "one")]
    df = spark.createDataFrame(docs, "lang string, source string, text string").withColumn("term", F.lit(1))
    want = divergence(docs, 4, 10)
    assert set(map(tuple, term_divergence(df, 4, 10).collect())) == want
    collide = lambda term: F.length(term).cast("bigint")
    assert set(map(tuple, term_divergence(df, 4, 10, collide).collect())) == want
    assert term_divergence(df.limit(0)).count() == 0
