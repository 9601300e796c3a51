"""Stages that filter documents keep columns whose names they might use themselves."""

from pyspark.sql import functions as F

from heatsheet.llm import decontaminate, mixing, simhash, toxicity


def test_columns_stay_as_they_are(spark):
    texts = [f"the quiet river number {i} runs past the old mill" for i in range(20)] + [f"you horrid vile fool number {i} get lost" for i in range(20)]
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    names = ["copy", "_copy", "_key", "key", "_row", "_toxicity", "score", "size", "part"]
    docs = docs.select("*", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names])
    labels = spark.createDataFrame([(i, 0, int(i >= 20)) for i in range(40)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, texts[3])], "item_id long, text string")
    kept = {
        "toxicity": toxicity.drop_toxic(docs, labels),
        "near duplicates": simhash.keep_one_per_group(docs),
        "leaks": decontaminate.drop_leaked(docs, items),
        "mix": mixing.take_mix(docs),
    }
    for stage, df in kept.items():
        rows = df.collect()
        assert rows and df.columns[: len(docs.columns)] == docs.columns, stage
        assert all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names), stage
    assert kept["mix"].columns[-1] == "__copy" and kept["leaks"].where("doc_id = 3").count() == 0
