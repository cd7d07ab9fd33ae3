"""Encoding, page texts, pseudonyms and line templates.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from velodock.llm.bpe import (Codec, Encoder, Lexicon, Vocabulary, compile_lexicon, encode_documents, token_ids,
                              token_lengths)
from velodock.llm.html_text import extract_main_text, main_text
from velodock.llm.length_histogram import length_histogram, length_quantiles, totals_at
from velodock.llm.line_templates import drop_recurring_lines
from velodock.llm.pseudonyms import pseudonymise

DOCS = "doc_id bigint, text string"
TEXTS = ["Hello  world", "  x\n\n y \t z", " ", "it's we'll 12abc ²³ ½x", "a<|endoftext|> b<|endoftext|>",
         "　a b", "中文 字", "\U0001f469‍\U0001f467 x", "a" * 5000, " \n a", "x \n", "a\x85b\xa0c", "", None,
         "\x1c \x1d a", "the the the", "the the the"]


def test_encoding_equals_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.createDataFrame(list(enumerate(TEXTS)), DOCS).withColumn("ids", F.lit("clash"))
    rows = {r.doc_id: r for r in encode_documents(docs).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == ids
        assert rows[i].n_tokens == len(ids) and rows[i].decoded == (text or "")
    codec = Codec(spark)
    again = docs.select("text", codec.decode(codec.encode(F.coalesce("text", F.lit("")))).alias("read"))
    assert all(r.read == (r.text or "") for r in again.collect())


def test_long_words_are_merged_as_the_library_does():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, encoder = tokenizers.Tokenizer.from_file(path), Encoder(Vocabulary.load(path))
    rng = random.Random(3)
    words = ["".join(rng.choices(letters, k=n)) for letters in ("a", "ab", "etaoinshr", "的中文字一是")
             for n in (199, 201, 3000)]
    for word in [*words, "".join(rng.choices("etaoinshrdlu", k=1_000_000))]:
        ids = library.encode(word, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(word), "<u4").tolist() == ids
    assert not any(len(key) > 64 for memo in (encoder.words, encoder.chunks, encoder.spaced) for key in memo)


def test_ids_without_decoding(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS), (None, "x")], DOCS)
    want = encode_documents(docs).select("doc_id", "n_tokens", "ids")
    assert sorted(map(str, token_ids(docs).collect())) == sorted(map(str, want.collect()))
    assert token_ids(docs.limit(0)).count() == 0


def test_lexicon_shares_endings_and_keeps_ids():
    vocabulary = Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    words = {w.encode(): vocabulary.merge(w.encode()) for w in ("walking", "talking", "walk", "walked", "talked")}
    lexicon = Lexicon(compile_lexicon(words))
    assert all(np.frombuffer(lexicon.find(w), "<u4").tolist() == ids for w, ids in words.items())
    assert lexicon.find(b"talk") is None and lexicon.find(b"walkings") is None
    assert len(lexicon.ends) < sum(len(w) for w in words) / 2
    assert Lexicon(compile_lexicon({})).find(b"a") is None


def test_length_histogram_against_plain_sums(spark):
    lengths = [0, 3, 3, 7, 1500, 1500, 4000, None]
    histogram = length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens bigint"))
    known = [n or 0 for n in lengths]
    for r in histogram.collect():
        assert r.documents == known.count(r.n_tokens)
        assert r.documents_at_least == sum(n >= r.n_tokens for n in known)
        assert r.tokens_at_least == sum(n for n in known if n >= r.n_tokens)
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in known)
    cut = {r.context_limit: (r.truncated_tokens, r.documents_cut) for r in totals_at(histogram, [5, 2000]).collect()}
    assert cut == {limit: (sum(min(n, limit) for n in known), sum(n > limit for n in known)) for limit in (5, 2000)}
    assert length_quantiles(histogram, [0.5]).first().n_tokens == 3
    assert length_histogram(spark.createDataFrame([], "n_tokens bigint")).count() == 0
    assert token_lengths(spark.createDataFrame([], DOCS)).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies, agree.</div>
<article class="no-comments"><h1>A  title</h1><p>First long paragraph, with words &amp; marks; it goes on.<br><p>Second
 paragraph with a <a href="/x">link</a> inside, and more words.</p><p>Yes.</p></article>
<aside>Read this too, please.</aside><section id="comments"><p>I liked this article, really.</p></section>
<form><p>Send us a message, today.</p></form><script>var t = "</p>";</script><footer>Bye.</footer></body></html>"""


def test_main_text_of_a_page():
    assert main_text(PAGE) == ("A title\nFirst long paragraph, with words & marks; it goes on.\n"
                               "Second paragraph with a link inside, and more words.\nYes.")
    for nothing in (None, "", "<p>", "<!-- only", "<script>x", "<nav>Menu</nav>"):
        assert main_text(nothing) == ""
    assert main_text("plain text, no markup") == "plain text, no markup"


def test_short_parts_of_an_article_are_kept():
    long = "A long paragraph, with many words and marks; it goes on. " * 9
    parts = ["Title", long.strip(), *[f"Item {i} of a list without any mark" for i in range(6)], long.strip(),
             "Cell", "12", "A short quote", long.strip()]
    items = "".join(f"<li>{p}" for p in parts[2:8])
    text = (f"<h1>Title</h1><p>{long}</p><ul>{items}</ul><p>{long}</p><table><tr><td>Cell<td>12</table>"
            f"<blockquote>A short quote</blockquote><div class='share'>Share</div><p>{long}</p>")
    for tag in ("article", "div"):
        page = f"<body><div><a href='/'>Home</a></div><{tag}>{text}</{tag}><div><a href='/x'>More</a></div></body>"
        assert main_text(page).split("\n") == parts


def test_wrappers_named_after_the_layout_are_read():
    text = "<h1>Title</h1><p>A paragraph, with some words and marks; it goes on.</p>"
    around = "<div class='main-nav'>Menu, one.</div><div id='comments'><article class='comment'><p>Nice, {}.</p></article></div>"
    for name in ("layout no-sidebar", "site has-sidebar", "right-sidebar", "menu"):
        for inner in (f"<article>{text}</article>", text):
            page = f"<body><div class='{name}'>{inner}{around.format('yes ' * 3)}</div></body>"
            assert main_text(page) == "Title\nA paragraph, with some words and marks; it goes on."
    assert "Nice" not in main_text(f"<body><article>{text}</article>{around.format('yes ' * 99)}</body>")


PARTS = """reader-comments comment-list ad-container related-posts share-buttons newsletter-signup cookie-bar
alert advertisement sidebar_left widget-area breadcrumb site-footer promo-box socialLinks popup-overlay
subscribe-form sponsored-content site-notice disqus_thread"""


def test_named_parts_are_left_out_inside_and_beside_the_article():
    text = "<h1>Title</h1><p>A paragraph, with some words and marks; it goes on.</p>"
    code = "<pre><code>x = 1 <span class='hljs-comment'># one, of course</span></code></pre>"
    for name in PARTS.split():
        part = f"<div class='{name}'><p>Something else, said here; and more of it.</p></div>"
        for tag in ("article", "div"):
            for page in (f"<{tag}>{text}{part}{code}</{tag}>", f"{part}<{tag}>{text}{code}</{tag}>{part}"):
                assert main_text(f"<body>{page}</body>") == (
                    "Title\nA paragraph, with some words and marks; it goes on.\nx = 1 # one, of course"), name


def test_deeply_nested_pages_take_time_in_proportion():
    start = time.perf_counter()
    assert main_text("<div>some, text" * 50_000).count("\n") == 49_999
    assert main_text("<div>" * 50_000 + "text" + "</span></div>" * 50_000) == "text"
    assert time.perf_counter() - start < 30  # seconds; hours if each block looked at all elements around it


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "t"), (1, "u", PAGE, "t"), (2, None, None, None)],
                                  "page_id int, url string, html string, text string")
    rows = extract_main_text(pages).collect()
    assert len(rows) == 3 and rows[0].text == rows[1].text and rows[2].text == ""
    assert extract_main_text(pages.limit(0)).count() == 0


def test_pseudonyms_keep_format_and_links(spark):
    docs = spark.createDataFrame([
        (1, "Card 4111 1111 1111 1111 and 4111111111111112, call +1 (555) 123-4567."),
        (2, "Card 4111111111111111 on 2024-02-29 or 29.02.2024, not 2023-02-30."),
        (3, "Host 10.20.30.40 or 999.1.1.1, mail jo.doe7@mail.example.com, id 123-45-6789."),
        (4, None), (5, ""), (6, "no data here")], DOCS)
    rows = {r.doc_id: r for r in pseudonymise(docs, "secret").collect()}
    one = re.fullmatch(r"Card (\d{4} \d{4} \d{4} \d{4}) and 4111111111111112, call \+1 \(\d{3}\) \d{3}-\d{4}\.", rows[1].text)
    two = re.fullmatch(r"Card (\d{16}) on (\d{4})-(\d\d)-(\d\d) or (\d\d)\.(\d\d)\.(\d{4}), not 2023-02-30\.", rows[2].text)
    assert one[1].replace(" ", "") == two[1] != "4111111111111111"
    assert two[2] + two[3] + two[4] == two[7] + two[6] + two[5]
    digits = [int(d) for d in reversed(two[1])]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert re.fullmatch(r"Host [\d.]+ or 999\.1\.1\.1, mail [a-z]{2}\.[a-z]{3}\d@mail\.example\.com, id \d{3}-\d\d-\d{4}\.", rows[3].text)
    assert [rows[i].n_replaced for i in range(1, 7)] == [2, 3, 3, 0, 0, 0]
    assert [rows[i].text for i in (4, 5, 6)] == [None, "", "no data here"]
    assert pseudonymise(docs, "other").where("doc_id = 2").first().text != rows[2].text
    many = spark.range(2000).select("id", F.concat(F.lit("2001-01-01 10.0."), F.floor(F.col("id") / 250).cast("string"),
                                                   F.lit("."), (F.col("id") % 250).cast("string")).alias("text"))
    assert pseudonymise(many.withColumnRenamed("id", "doc_id"), "k").select("text").distinct().count() == 2000


def test_pseudonyms_of_national_formats(spark):
    # All values are invented or official examples.
    values = ["651-555-8500", "651.555.8500", "06 12 34 56 78", "020 7946 0958", "12/25/2024", "25/12/2024",
              "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"]
    kept = ["DE88 3704 0044 0532 0130 00", "151-555-8500", "13/32/2024", "10 06 12 34 56 78 90", "12 34 56", "AB12 CODE"]
    docs = spark.createDataFrame([(i, f"See {v}, please.") for i, v in enumerate(values + kept)], DOCS)
    rows = sorted(pseudonymise(docs, "secret").collect())
    new = [r.text[4:-9] for r in rows]
    assert new[len(values):] == kept and not any(r.n_replaced for r in rows[len(values):])
    for old, now in zip(values, new):
        assert old != now and re.sub("[0-9]", "0", old) == re.sub("[0-9]", "0", now), old
    assert new[0].replace("-", "") == new[1].replace(".", "")
    month, day, year = new[4].split("/")
    assert new[5] == f"{day}/{month}/{year}"
    for account in new[6:8]:
        account = account.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def plain_templates(text: str) -> list[tuple[tuple, int, int]]:
    """Templates of a line, with the words it has and the documents that it may lack."""
    line = re.sub("[0-9][^ ]*", "<*>", text)
    tokens = line.split(" ")
    n = len(tokens)
    words = min(50, max(n, len(text.encode()) // 10))
    if words < 3 or not re.search(r"[^\W_]", text):
        return []
    exact, whole = (("exact", text), words, words), (("whole", line), min(n, 10), 0)
    cuts = [3 + i * (n - 3) // 3 for i in range(4)]
    varied = [((i, n, *tokens[:a], None, *tokens[b:]), min(n, 10), 0) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    spare = sum(t != "<*>" and bool(re.search(r"[^\W\d_]", t)) for t in tokens) - max(2, line.count("<*>"))
    if line == text:
        return [exact] + varied * (n >= 8)
    return [exact] + [whole] * (spare >= 0) + varied * (n >= 8 and spare >= -(-(n - 3) // 3))


def test_recurring_lines_against_a_plain_version(spark):
    rng = random.Random(8)
    words = "all rights reserved by the city of paris on page 7 12 2024 and more }".split()
    lines = [" ".join(rng.choices(words, k=rng.choice([1, 2, 3, 4, 6, 9, 14, 30]))) for _ in range(150)]
    lines += [" ".join([*rng.choices(words[:4], k=5), *"city of paris and more".split(), rng.choice(words)]) for _ in range(50)]
    texts = {i: [rng.choice(lines) for _ in range(rng.randrange(1, 12))] for i in range(400)}
    owners = defaultdict(set)
    for i, text in texts.items():
        for line in text:
            for template in plain_templates(line):
                owners[template].add(i)

    def gone(i: int, line: str) -> bool:
        return any(i > min(owners[t]) and len(owners[t]) >= max(12 - t[2] * 10 // 50, 400 * 0.0005 * (10 - t[1]))
                   for t in plain_templates(line))

    want = {i: "\n".join(line for line in text if not gone(i, line)) for i, text in texts.items()}
    docs = spark.createDataFrame([(i, "\n".join(text)) for i, text in texts.items()], DOCS)
    assert {r.doc_id: r.text for r in drop_recurring_lines(docs, min_documents=12).collect()} == want
    assert 0 < sum(len(t) for t in want.values()) < sum(len("\n".join(t)) for t in texts.values())


def test_ordinary_short_lines_stay_in_a_large_corpus(spark):
    notice = "All rights reserved worldwide."
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.concat_ws("\n", F.concat(F.lit("own "), F.hex("id")), F.when(
        F.col("id") % 400 == 0, "}\nreturn x\nfor x in values:\nYes, I think so.").when(F.col("id") % 100 == 1, notice)).alias("text"))
    changed = drop_recurring_lines(docs).alias("new").join(docs.alias("old"), "doc_id").where("new.text <> old.text")
    rows = changed.select("doc_id", F.col("old.text").alias("old"), F.col("new.text").alias("new")).collect()
    assert {r.doc_id for r in rows} == set(range(101, 6000, 100))
    assert all(r.old == f"{r.new}\n{notice}" for r in rows)


def test_recurring_lines_stay_in_their_first_document(spark):
    own = ["alpha", "beta", "gamma", "delta", "epsilon"]
    rows = [(i, f"Own words about {own[i]}.\n\nAll rights reserved {2000 + i}\nPosted in this section by {own[i]} for all of today") for i in range(5)]
    rows += [(9, None), (10, ""), (11, "Own line\nOwn line\nOwn line\nOwn line"), (12, "All rights reserved 1999")]
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in rows], DOCS + ", key string, pos int")
    found = drop_recurring_lines(docs, min_documents=4)
    got = {r.doc_id: r.text for r in found.collect()}
    assert found.columns == docs.columns and len(got) == len(rows)
    assert got[0] == rows[0][1]
    assert [got[i] for i in range(1, 5)] == [f"Own words about {own[i]}.\n" for i in range(1, 5)]
    assert (got[9], got[10], got[11], got[12]) == (None, "", rows[7][1], "")
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def test_longer_lines_recur_in_fewer_documents(spark):
    line = lambda word, n: " ".join(f"{word}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(n))
    two, five, short, unspaced = line("p", 60), line("q", 35), line("s", 4), "长句" * 100
    docs = spark.createDataFrame([(i, "\n".join([f"Own {'x' * i}", five, short] + [two, unspaced] * (i < 2)))
                                  for i in range(5)], DOCS)
    got = {r.doc_id: r.text.split("\n")[1:] for r in drop_recurring_lines(docs).collect()}
    assert got == {0: [five, short, two, unspaced]} | {i: [short] for i in range(1, 5)}
    # Only exact repeats count in few documents: figures in a long line may be its own.
    docs = spark.createDataFrame([(i, f"{two} {i}") for i in range(5)], DOCS)
    assert sorted(r.text for r in drop_recurring_lines(docs).collect()) == [f"{two} {i}" for i in range(5)]


def test_rows_of_figures_recur_by_their_exact_text_only(spark):
    own = lambda i: [f"{i} {i * 7} {i * 9}", f"Paris {i} {i + 3}", f"| {i} | {i} | {i} | {i} |", f"- {i}.5 -"]
    shared = "10 20 30"
    docs = spark.createDataFrame([(i, "\n".join(own(i) + [shared, f"Printed on page {i}"])) for i in range(12)], DOCS)
    got = {r.doc_id: r.text.split("\n") for r in drop_recurring_lines(docs).collect()}
    assert got == {0: own(0) + [shared, "Printed on page 0"]} | {i: own(i) for i in range(1, 12)}


def test_lines_of_long_documents_are_found_by_position(spark):
    shared = [f"shared line {chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    docs = spark.createDataFrame([(d, "\n".join(x for i, s in enumerate(shared) for x in (s, f"own {chr(97 + d)} {'z' * i}")))
                                  for d in range(4)], DOCS)
    got = {r.doc_id: r.text for r in drop_recurring_lines(docs, min_documents=4).collect()}
    assert got[3] == "\n".join(f"own d {'z' * i}" for i in range(200))
