"""URL models learnt from judged examples. All hosts are made up for the test."""

import random

from heatsheet.llm import urls


def test_models_judge_hosts_that_they_have_not_seen(spark):
    draw = random.Random(9)
    good = lambda: "".join(draw.choices(["gar", "den", "mu", "sic", "lib", "rary", "his", "tory", "cook", "ing"], k=3))
    bad = lambda: "".join(draw.choices(["win", "cash", "jack", "pot", "fast", "zz", "xx", "free", "spin", "luck"], k=3))
    rows = sorted({(f"https://{bad() if i % 3 == 0 else good()}.example.com/en/{i}", i % 3 == 0) for i in range(900)})
    draw.shuffle(rows)
    seen, fresh = rows[:600], [r for r in rows[600:] if r[0].split("/")[2] not in {s[0].split("/")[2] for s in rows[:600]}]
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(fresh)], "page_id long, url string")
    examples = spark.createDataFrame(seen, "url string, rejected boolean")
    got = {r.page_id: r for r in urls.judge(pages, examples=examples).collect()}
    assert len(got) == len(fresh) > 100 and all(r.rule is None for r in got.values())
    right = sum((got[i].verdict == "block") == rejected for i, (_, rejected) in enumerate(fresh))
    assert right / len(fresh) >= 0.95
    # None of these hosts holds a listed word, so without the examples nothing is blocked.
    assert urls.judge(pages).where("verdict = 'block'").count() == 0
