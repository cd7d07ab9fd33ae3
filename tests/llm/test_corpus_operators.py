"""Near copies, benchmark passages, quality and archive revisits, against plain versions."""

from __future__ import annotations

import datetime as dt
import random
import re
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import drop_lines, keep_one_copy, run
from velodock.llm.components import connected_components
from velodock.llm.decontamination import LENGTHS, benchmark_matches, drop_contaminated, walks_needed
from velodock.llm.embedding_dedup import embedding_groups
from velodock.llm.quality import fit_quality_model
from velodock.llm.revisits import canonical_url, resolve_revisits
from velodock.llm.simhash import drop_near_copies, fingerprint, linked_fingerprints, simhash_groups

DOCS = "doc_id bigint, text string"
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefghij", k=RANDOM.randint(3, 8))) for _ in range(900)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=n))


def smallest_reachable(nodes, links) -> dict:
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    edges = spark.createDataFrame(links + [(None, 3)], "a bigint, b bigint")
    rows = connected_components(edges).collect()
    want = smallest_reachable({n for e in links for n in e}, links)
    groups = {}
    for r in rows:
        groups.setdefault(r.root, set()).add(want[r.node])
    assert len(rows) == 41 + 30 + 2 and len(groups) == 3 and all(len(g) == 1 for g in groups.values())
    assert connected_components(edges.limit(0)).count() == 0


def test_fingerprint_by_its_definition():
    text = "The quick\tBROWN Été fox the quick brown"
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    assert fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint("One two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_links_of_fingerprints_are_complete(spark):
    values = {RANDOM.getrandbits(64) for _ in range(60)}
    for v in list(values):
        for flips in range(1, 6):
            values.add(v ^ sum(1 << b for b in RANDOM.sample(range(64), flips)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = {(r.a, r.b) for r in linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp bigint")).collect()}
    assert found == {(min(a, b), max(a, b)) for a, b in combinations(signed, 2) if 0 < ((a ^ b) & (2**64 - 1)).bit_count() <= 3}


def test_near_copies_are_grouped(spark):
    base = prose(400)
    rows = [(5, base), (3, base), (9, base + " " + WORDS[0]), (1, prose(300)), (7, None), (8, ""), (4, prose(2)), (4, "x")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("fp", F.lit("clash"))
    got = sorted((r.doc_id, r.component_id) for r in simhash_groups(docs).collect())
    assert [g for g in got if g[0] != 4] == [(1, 1), (3, 3), (5, 3), (7, 7), (8, 7), (9, 3)]
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 3, 4, 7}
    assert simhash_groups(docs.limit(0)).count() == 0


def test_copies_that_lost_their_passages_are_still_copies(spark):
    text = "\n".join([prose(80), prose(12), prose(90), prose(9)])
    docs = spark.createDataFrame([(1, text), (2, text), (3, prose(60))], DOCS)
    lean = drop_lines(spark, docs, "")
    assert len({r.text for r in lean.collect()}) == 3
    assert {(r.doc_id, r.text) for r in keep_one_copy(spark, lean, "").collect()} == {
        (r.doc_id, r.text) for r in docs.where("doc_id <> 2").collect()}


def test_one_row_of_each_group_of_copies_stays(spark):
    one, two, three = prose(90), prose(90), prose(90)
    rows = [(None, one), (None, one), (7, two), (7, two), (7, three), (None, two), (8, two), (9, None), (None, "")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("fp", F.array(F.lit("clash")))
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), str(r.text)) for r in kept.collect()) == sorted(
        [("None", one), ("7", two), ("7", three), ("9", "None")])
    assert drop_near_copies(docs.limit(0)).count() == 0


def test_pipeline_keeps_every_clean_document(spark, tmp_path):
    texts = [prose(60) for _ in range(40)]
    item = prose(20)
    rows = [*enumerate(texts), (None, prose(60)), (None, prose(60)), (3, prose(60)), (50, texts[4]),
            (51, f"{prose(30)} {item} {prose(30)}"), (52, None), (53, "")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("lang", F.lit("xx"))
    tables = {"documents": docs, "labels": spark.createDataFrame([], "doc_id bigint, quality int"),
              "benchmark": spark.createDataFrame([(1, item), (2, WORDS[0])], "item_id bigint, text string")}
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    got = run(spark, str(tmp_path)).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(map(str, [*range(40), None, None, 3, 52]))
    assert all((r.n_tokens > 60) == (r.doc_id != 52) and len(r.ids) == 4 * r.n_tokens for r in got)
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    for name in ("labels", "benchmark"):
        tables[name].write.parquet(f"{tmp_path}/none/{name}.parquet")
    assert run(spark, f"{tmp_path}/none").count() == 0


def test_embeddings_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 64))
    rows = [(i, (centres[i % 12] + rng.normal(size=64) * 0.13).tolist(), i % 2) for i in range(240)]
    rows += [(300 + i, rows[i][1], rows[i][2]) for i in range(5)]
    odd = [(400, None, 1), (401, [0.0] * 64, 1), (402, [float("nan")] * 64, 1), (403, [], 1), (404, rows[0][1], None),
           (405, [None] + [1.0] * 63, 1), (406, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int").withColumn("id", F.lit("clash"))
    v = np.array([r[1] for r in rows], np.float32).astype(float)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    near = v @ v.T >= 0.98
    links = [(rows[i][0], rows[j][0]) for i, j in combinations(range(len(rows)), 2) if near[i, j] and rows[i][2] == rows[j][2]]
    root = smallest_reachable([r[0] for r in rows + odd], links)
    counts = {r[0]: sum(r[0] in e for e in links) for r in rows + odd}
    got = embedding_groups(table).collect()
    assert len(links) > 200 and len(got) == len(rows) + len(odd)
    for r in got:
        assert (r.n_links, r.component_id, r.kept) == (counts[r.vec_id], root[r.vec_id], root[r.vec_id] == r.vec_id)
    assert embedding_groups(table.limit(0)).count() == 0


def test_benchmark_passages_are_found_and_prose_is_not(spark):
    items = [(i, prose(RANDOM.randint(12, 60))) for i in range(30)]

    def edited(text: str) -> str:
        words = text.split()
        for _ in range(len(words) // 10):
            words[RANDOM.randrange(len(words))] = "changed"
        return " ".join(words)

    docs = [(i, prose(50) + "\n" + text.upper() + ". " + prose(50)) for i, text in items]
    docs += [(100 + i, prose(50) + " " + edited(text) + " " + prose(5)) for i, text in items]
    docs += [(200 + i, prose(200)) for i in range(30)] + [(300, None), (301, "")]
    corpus = spark.createDataFrame(docs, DOCS).withColumn("item_id", F.lit("clash"))
    bench = spark.createDataFrame(items + items[:3] + [(90, None), (None, prose(20)), (91, "too few words")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_matches(corpus, bench).collect()}
    assert all((i, i) in found and found[i, i].edits == 0 and found[i, i].first_word == 50 for i, _ in items)
    assert sum((100 + i, i) in found for i, _ in items) >= 27
    assert all(doc % 100 == item and doc < 200 for doc, item in found)
    clean = drop_contaminated(corpus, bench)
    assert clean.columns == corpus.columns and {r.doc_id for r in clean.collect()} >= {*range(200, 230), 300, 301}
    assert benchmark_matches(corpus, bench.limit(0)).count() == benchmark_matches(corpus.limit(0), bench).count() == 0


def test_long_and_short_benchmark_items_are_all_found(spark):
    items = [(i, prose(n)) for i, n in enumerate([5, 6, 7, 10, 15, 40] + [100, 200] * 10)]

    def edited(text: str, kinds: str) -> str:
        words = text.split()
        places = RANDOM.sample(range(len(words)), len(words) // 5)
        for at in sorted(places, reverse=True):
            kind = RANDOM.choice(kinds)
            words[at:at + 1] = {"d": [], "i": [words[at], "added"], "s": ["changed"]}[kind]
        return " ".join(words)

    docs = [(100 * k + i, f"{prose(30)} {edited(text, kinds)} {prose(30)}")
            for k, kinds in enumerate(["d", "i", "dis"]) for i, text in items]
    # Short sentences invented for the test.
    short = [(50, "Quite short"), (51, "今天天气很好"), (52, "not there")]
    docs += [(900, "This is quite short."), (901, "他说今天天气很好。"), (902, "quite a short one, not here, there; 今天很好")]
    bench = spark.createDataFrame(items + short, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_matches(spark.createDataFrame(docs, DOCS), bench).collect()}
    assert found.keys() == {(100 * k + i, i) for k in range(3) for i, _ in items} | {(900, 50), (901, 51)}
    assert all(r.edits <= r.item_words // 5 for r in found.values())
    assert (found[900, 50].first_word, found[900, 50].end_word) == (2, 4)


def least_edits(item: list[str], text: list[str]) -> int:
    """Word edits between an item and the nearest passage of a text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, other in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (word != other))
    return min(row)


def test_recall_of_edited_passages_against_all_comparisons(spark):
    rng = random.Random(11)
    items = [(i, " ".join(rng.choices(WORDS, k=n))) for i, n in enumerate([15, 20, 40, 80, 200] * 4)]
    docs = []
    for kind in "dis":
        for i, text in items:
            words = text.split()
            for at in sorted(rng.sample(range(len(words)), len(words) // 5), reverse=True):
                words[at:at + 1] = {"d": [], "i": [words[at], rng.choice(WORDS)], "s": [rng.choice(WORDS)]}[kind]
            docs.append((len(docs), " ".join(rng.choices(WORDS, k=9) + words + rng.choices(WORDS, k=9))))
    corpus = spark.createDataFrame(docs, DOCS).repartition(4)
    found = {(r.doc_id, r.item_id) for r in benchmark_matches(corpus, spark.createDataFrame(items, "item_id int, text string")).collect()}
    near = {(d, i) for d, text in docs for i, item in items
            if least_edits(item.split(), text.split()) <= len(item.split()) // 5}
    assert found <= near and len(near) >= len(docs)
    for kind in range(3):
        there = {(d, i) for d, i in near if d // 20 == kind}
        assert len(found & there) >= 0.9 * len(there)


def test_walks_follow_from_the_recall():
    assert [walks_needed(n) for n in LENGTHS] == sorted(map(walks_needed, LENGTHS), reverse=True)


def test_short_items_remove_no_documents(spark):
    docs = spark.createDataFrame([(1, "return x"), (1, prose(30)), (None, "return y"), (None, None), (2, "")], DOCS)
    copied = docs.where("length(text) > 50").first().text
    bench = spark.createDataFrame([(1, "return"), (2, copied)], "item_id int, text string")
    assert sorted(str(r.text) for r in drop_contaminated(docs, bench).collect()) == ["", "None", "return x", "return y"]
    assert drop_contaminated(docs, bench.limit(0)).count() == 5


def test_quality_on_rows_not_learned_from(spark):
    # Invented poor texts: shouted, repeated, or full of symbols.
    poor = [lambda: prose(80).upper().replace(" ", "!! "), lambda: " ".join([RANDOM.choice(WORDS)] * 80),
            lambda: prose(80).replace(" ", "$$$ ")]
    rows = [(i, prose(RANDOM.randint(20, 200)).capitalize() + "." if i % 4 else poor[i % 3](), int(i % 4 > 0)) for i in range(600)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], DOCS + ", y int")
    labels = docs.where("doc_id < 400").select("doc_id", F.col("y").alias("quality")).union(
        spark.createDataFrame([(1, None), (5000, 1)], "doc_id bigint, quality int"))
    scored = docs.withColumn("score", fit_quality_model(docs, labels).score("text")).collect()
    unseen = [r for r in scored if 400 <= r.doc_id < 900]
    assert np.mean([(r.score >= 0.3) == r.y for r in unseen]) > 0.97
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == len(rows) + 2
    blind = fit_quality_model(docs, labels.limit(0))
    assert {r[0] for r in docs.select(blind.score("text")).distinct().collect()} == {0.5}


def capture(name, kind, url, minute, tag=None, status=None, payload=None, extra=()):
    headers = [("ETag", tag)] * (tag is not None) + list(extra)
    at = dt.datetime(2025, 1, 1) + dt.timedelta(minutes=minute)
    return name, kind, url, at, status or (200 if kind == "response" else 304), headers, None, payload


def test_revisits_get_the_latest_earlier_response(spark):
    url, same = "http://www.Example.org:80/a/?b=2&a=1#top", "https://example.org/a?a=1&b=2&utm_source=x"
    rows = [capture("r1", "response", url, 0, '"1"', payload="old", extra=[("Server", "s"), ("Cache-Control", "x")]),
            capture("r2", "response", same, 500, '"2"', payload="new"),
            capture("r2", "response", same, 500, '"2"', payload="new"),
            capture("r3", "response", same, 700, '"3"', status=404, payload="gone"),
            capture("v1", "revisit", same, 10, 'W/"1"', extra=[("cache-control", "y"), ("Server", "t")]),
            capture("v2", "revisit", same, 499, '"1"'), capture("v3", "revisit", url, 900, '"2"'),
            capture("v4", "revisit", url, 901, '"9"'), capture("v5", "revisit", url, 902),
            capture("v6", "revisit", url, 0, '"1"'), capture("v7", "revisit", None, 5, '"1"'),
            capture("v8", "revisit", "http://other.org", 5, '"1"')]
    archive = spark.createDataFrame(rows, (
        "record_id string, record_type string, url string, captured_at timestamp, http_status int, "
        "headers array<struct<name: string, value: string>>, payload_digest string, payload string")).withColumn("at", F.lit("clash"))
    got = {r.record_id: r for r in resolve_revisits(archive).collect()}
    assert {k: (r.resolution, r.payload) for k, r in got.items()} == {
        "v1": ("resolved", "old"), "v2": ("resolved", "old"), "v3": ("resolved", "new"), "v4": ("changed", None),
        "v5": ("unverified", None), "v6": ("missing", None), "v7": ("missing", None), "v8": ("missing", None)}
    assert sorted((h["name"], h["value"]) for h in got["v1"].headers) == [
        ("ETag", 'W/"1"'), ("Server", "s"), ("cache-control", "y")]
    assert resolve_revisits(archive.limit(0)).count() == 0
    form = archive.select(canonical_url(F.col("url")).alias("u")).distinct().where("u is not null").collect()
    assert {r.u for r in form} == {"example.org/a?a=1&b=2", "other.org"}
