"""Repeated rows and rows without an id on their way through the corpus stages."""

import random
from collections import Counter

import corpus_pipeline
from heatsheet.llm import mixing

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices([a + b + c for a in "bcdfgh" for b in "aeiou" for c in "lmnr"], k=n))


def test_clean_documents_survive_all_stages(spark, tmp_path):
    leaked = prose(5, 30)
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = [(1, prose(1, 60)), (1, prose(1, 60)), (2, prose(2, 60)), (None, prose(3, 60)), (None, f"{prose(4, 30)} {leaked}")]
    now = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in texts], DOCS)
    for _, stage in corpus_pipeline.STAGES[1:]:
        now = stage(spark, now, str(tmp_path))
    assert Counter((r.doc_id, r.text) for r in now.collect()) == Counter(texts[1:4])


def test_mix_takes_each_repeated_row_as_decided(spark):
    rows = [(3, "a b c", "en", "web", 5)] * 2 + [(None, "d e f", "en", "web", 5)]
    taken = mixing.take_mix(spark.createDataFrame(rows, DOCS)).collect()
    assert Counter(r.text for r in taken) == {"a b c": 2, "d e f": 1}
