"""Benchmark items of every short length in the middle of a document, with every allowed substitution."""

import math
from itertools import combinations

from heatsheet.llm import decontaminate


def test_every_allowed_substitution_is_found(spark):
    items, docs, wanted = [], [], set()
    for n in range(1, 14):
        item = [f"w{n}x{i}" for i in range(n)]
        items.append((n, " ".join(item)))
        most = n - math.ceil(0.8 * n)
        for k in range(most + 2):
            for places in combinations(range(n), k):
                text = ["changed" if i in places else w for i, w in enumerate(item)]
                docs.append((len(docs), " ".join(["some", "words", "before", *text, "and", "many", "more", "words", "after", "it", "all"])))
                if k <= most:
                    wanted.add((len(docs) - 1, n))
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == wanted
