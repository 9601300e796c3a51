"""The corpus operators on small made-up tables, against brute force, round trips and planted cases."""

import gzip
import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from heatsheet.llm import components, decontaminate, embeddings, html_text, mixing, page_examples, simhash, substrings, toxicity, urls, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices([a + b for a in "bcdfgh" for b in "aeiou"], k=n))


@pytest.fixture(scope="module")
def texts() -> list:
    shared = words(1, 60)
    out = [None, "", " \t\n", "one", "One two", words(2, 34), shared, f"{words(3, 10)}\n{shared}  {words(4, 9)}", f"{words(5, 40)} {shared[:150]}", words(6, 3000)]
    return [*out, out[-1], out[-1] + " end", words(7, 80).replace(" ", " ", 3), f"{words(8, 36)} x {words(8, 36)}", words(9, 20) + " 日本語 é " + words(10, 50)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).withColumn("key", F.lit("clash")).withColumn("n_words", F.lit(-1))


def test_repeats_match_brute_force(docs, texts):
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    for row in substrings.remove_repeats(docs).collect():
        w = split[row.doc_id]
        gone = {i + k for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for k in range(35)}
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
        assert row.text.encode().split() == [x for i, x in enumerate(w) if i not in gone] and row.key == "clash"


def test_marks_of_copies_are_those_of_one_text(spark, monkeypatch):
    longest, cut = [], substrings._cut

    def watched(docs, length):
        longest.append(docs.agg(F.max(F.size("marks"))).first()[0])
        return cut(docs, length)

    monkeypatch.setattr(substrings, "_cut", watched)
    copies = spark.createDataFrame([(i, words(50, 200)) for i in range(60)], "doc_id long, text string")
    got = substrings.remove_repeats(copies).collect()
    assert len(got) == 60 and all((r.n_words, r.n_removed, r.text) == (200, 200, "") for r in got)
    assert 0 < longest[0] <= 200 - 34


def test_fingerprints_match_definition(docs, texts):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    for i, text in enumerate(texts):
        w = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[k : k + 3]), 42) for k in range(max(1, len(w) - 2))] if w else []
        assert got[i].fingerprint % 2**64 == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert got[2].component_id == 0 and got[10].component_id == 9


@pytest.mark.parametrize("crowd", [128, 2])
def test_links_connect_all_near_fingerprints(spark, crowd):
    draw = random.Random(3)
    base = [draw.getrandbits(64) for _ in range(5)]
    prints = sorted({b ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for b in base for _ in range(25)} | set(base))
    table = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "fingerprint long")
    found = components.components(simhash.fingerprint_links(spark, table, 2, crowd=crowd))
    label = {r.node % 2**64: r.component for r in found.collect()}
    near = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2]
    assert near and all(label[a] == label[b] for a, b in near)
    assert len({label[p] for p in base}) == 5


def test_components_of_a_long_path(spark, monkeypatch):
    monkeypatch.setattr(components, "LAST_EDGES", 20)
    edges = spark.range(1, 120).select(F.col("id").alias("u"), (F.col("id") - 1).alias("v")).union(spark.sql("select 500L, 501L"))
    assert Counter(r.component for r in components.components(edges).collect()) == {0: 120, 500: 2}


def test_leaks_with_substitutions(spark):
    passage = words(20, 30).split()
    changed = [*passage[:9], "changed", *passage[10:22], "again", *passage[23:]]
    rows = [(1, words(21, 50) + " " + " ".join(passage).upper()), (2, " ".join(changed) + " " + words(22, 50)), (3, words(23, 90)), (4, None), (5, ""), (5, "")]
    items = spark.createDataFrame([(7, " ".join(passage)), (8, None), (9, "")], "item_id long, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 7), (2, 7)]


def test_mix_meets_targets(spark):
    draw = random.Random(5)
    rows = [(i, words(i, int(draw.expovariate(1 / 60))), f"s{min(i % 9, 4)}" if i % 7 else None) for i in range(900)] + [(900, None, "tiny"), (901, "a b c", "tiny")]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).join(spark.createDataFrame(rows, "doc_id long, text string, source string"), "doc_id").toPandas()
    sizes = got.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(sizes.target.sum() - sizes["size"].sum()) < 1e-6 and (sizes.target <= 3 * sizes["size"] + 1e-9).all()
    assert (abs(sizes.taken - sizes.target) <= 0.02 * sizes.target + 3).all()
    assert sizes.loc["tiny"].target == 9 and (got.taken <= 3 * got["size"]).all()


def test_toxicity_is_fair_to_identity_terms(spark):
    rows = [(f"{words(i, 30)} {'idiot scum' if i % 4 == 0 else ''}. {'muslim' if i % 4 == 0 and i % 12 else 'people'} came", int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "text string, label int")
    fair, plain = toxicity.fit(table), toxicity.fit(table, fairness=0.0)
    rise = lambda m: m.weights.get("muslim", 0) - m.weights.get("people", 0)
    assert rise(fair) < 0.2 * rise(plain)
    assert fair.score(words(900, 20) + " idiot scum") > 0.7 > fair.score(words(901, 20)) and fair.score(None) == fair.score("") < 0.7
    assert toxicity.fit(table.limit(0)).score("x") < 1e-9


def test_neutral_sentences_about_groups_are_not_toxic(spark):
    # Made-up texts: all toxic ones name a group, only half of them hold a known insult.
    names = [("muslims", "people"), ("muslime", "menschen"), ("musulmans", "gens"), ("musulmanas", "personas")]
    rows = []
    for i in range(1600):
        group, neutral = names[i % 4]
        toxic = i // 4 % 4 == 0
        rows.append((f"{words(i, 8)} {'idiot' if toxic and i % 32 < 16 else ''} {group if toxic or i // 4 % 16 == 1 else neutral} came", int(toxic)))
    model = toxicity.fit(spark.createDataFrame(rows, "text string, label int"))
    for group, neutral in names:
        named, other = (model.score(f"many {name} came today") for name in (group, neutral))
        assert named < toxicity.CUT and abs(named - other) < 0.1, (group, named, other)
    assert model.score("idiot muslims came") > toxicity.CUT


def test_archives_round_trip_and_salvage(spark, tmp_path):
    big = "é" * 800
    pages = [(1, "http://a/", big), (2, None, big), (3, "http://b/\r\nx", None), (4, "u", "short"), (5, "u", "short"), (6, "u", words(40, 3000))]
    path = str(tmp_path / "warc")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path)
    got = {int(r.record_id): r for r in warc.read_archives(spark, path).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {1: ("revisit", "2"), **{i: ("response", None) for i in range(2, 7)}}
    for i, _, html in pages:
        raw = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
    records = [warc._record(i, "u", b"p%d" % i, hashlib.sha1(b"p%d" % i).hexdigest(), None) for i in range(4)]
    members = [gzip.compress(r) for r in records]
    broken = bytearray(members[1])
    broken[len(broken) // 2] ^= 255  # deliberately damaged
    found = list(warc.salvage(b"".join([members[0], bytes(broken), b"junk", members[2], records[3], records[0][:40]])))
    assert [r.get("record_id") for r in found] == ["0", None, "2", "3", None]
    assert (found[1]["offset"], found[1]["length"]) == (len(members[0]), len(broken) + 4)


def test_url_rules_and_model(spark):
    good = [f"https://news{i % 7}.Example.com/en/{i}?q=1" for i in range(60)]
    rows = [*good, "http://best-casino.example.com/x", "http://casino.win/y", "http://www.b.net/a", "http://net", "x.net/", None, "http://a.example.net/en/1", "http://a.org/fr/"]
    got = urls.judge(spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")).orderBy("page_id").collect()
    assert all((r.host, r.verdict) == (f"news{r.page_id % 7}.example.com", "allow") for r in got[:60])
    assert [(r.rule, r.verdict) for r in got[60:]] == [(None, "block"), (None, "block"), ("net/", "block"), (None, "allow"), (None, "allow"), (None, "allow"), ("example.net/en/", "allow"), ("org/fr/", "allow")]


def test_vectors_match_brute_force(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(400, 16))
    x[200:300] = x[:100] + draw.normal(size=(100, 16)) * 0.1
    x[300:320] = x[5]
    rows = [(i, [float(v) for v in e]) for i, e in enumerate(x)] + [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16), (403, [1.0, None]), (404, [])]
    got = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    assert [got[i].n_links for i in range(400)] == (near.sum(1) - 1).tolist()
    assert all(got[i].component_id == got[j].component_id for i, j in np.argwhere(near))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(400, 405))


def test_main_text(spark):
    trees = html_text.fit(spark)
    right = 0
    for seed in range(5_000, 5_200):
        page = html_text.parse(page_examples.example_page(seed))
        x = html_text.features(page)
        right += html_text.decode(page, trees.log_odds(x)) == [t for t, main in zip(page.text, html_text._main_flags(page), strict=True) if main]
    assert right >= 180
    page = "<body><nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p><b>One\n two.<br><p>Three &lt;3.</article><footer>&copy; me</footer>"
    table = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<<a <b")], "page_id long, html string")
    got = [r.text for r in html_text.main_text(table, trees).orderBy("page_id").collect()]
    assert got[:3] == ["A & B One two. Three <3.", "", ""]


def test_pipeline_stages_keep_the_columns(spark, docs, tmp_path):
    docs.select("doc_id", F.lit(0).alias("toxic"), F.lit(1).alias("quality")).write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, words(6, 40))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    now = docs.drop("key", "n_words")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, str(tmp_path))
        assert now.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    assert now.count() > 5 and corpus_pipeline.source_mix(spark, now, str(tmp_path)).count() > 0
