"""Spelling variants against brute force, on made-up words."""

import random
from collections import Counter

import pytest

from heatsheet.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(words, least_length, least_count, factor):
    n = {w: k for w, k in Counter(w for w in words if w and len(w) >= least_length).items() if k >= least_count}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: b if b and n[b] >= factor * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("group_words", [50_000, 20])
def test_variants_match_brute_force(spark, group_words):
    draw = random.Random(2)
    stems = ["".join(draw.choices("abé", k=draw.randint(2, 8))) for _ in range(60)] + ["ab" + "".join(draw.choices("abcd", k=4)) for _ in range(80)]
    words = [w for w in stems for _ in range(draw.choice([1, 2, 3, 9, 30]))] + [None, "", "a", "aaaa" * 500, "aaaa" * 500 + "b"] * 2
    words += ["chainword"] * 64 + ["chainwore"] * 16 + ["chainwoe"] * 4 + ["chaiwoe"] * 2
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(table.repartition(5), 2, 2, 2, group_words).select("word", "form", "root", "n", "n_near", "form_n").collect()}
    assert got == brute_force(words, 2, 2, 2)
    assert got["chaiwoe"][:2] == ("chainwoe", "chainword")


def test_occurrences_keep_letters_beyond_ascii(spark):
    docs = spark.createDataFrame([(1, "Être 2x ÉTÉ, don't"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling.occurrences(docs).collect()] == ["Être", "x", "ÉtÉ", "don", "t"]
    assert spelling.spelling_variants(spelling.occurrences(docs.limit(0))).count() == 0
