"""URL filtering with rules and character language models.

A rule decides the URLs it fits; the longest one wins. For the others, two
variable-order Markov models, one of accepted and one of rejected URLs, give the
probability of each character after the ones before it. Long contexts that were
seen rarely lean on shorter ones. A URL is blocked if the rejected model explains
it better by more than a calibrated margin for each character.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatsheet.llm.storage import stored
from heatsheet.sources.tables import read_table

ORDER = 5
#: Weight of the shorter context, in characters seen.
PRIOR = 2.0
ALPHABET = 256
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: Words in a host name that mark a URL as an example of a rejected one.
REJECTED_WORDS = ("ads", "adult", "bet", "bets", "casino", "escort", "loan", "loans", "pills", "poker", "porn", "sex", "slots", "spam", "viagra", "warez", "xxx")


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL column; both empty for null or without ``://``."""
    rest = F.coalesce(F.regexp_extract(F.col(url).cast("string"), r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule (host and path as one text) and its verdict; null if none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, path, then in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, then).otherwise(verdict)
    return rule, verdict


def _grams(urls: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and ``gram``: each character of ``line`` with the ``ORDER - 1`` before it."""
    line = F.concat(F.lit("\n" * (ORDER - 1)), "line", F.lit("\n"))
    return urls.select(*keep, line.alias("line")).select(*keep, F.expr(f"explode(transform(sequence(1, length(line) - {ORDER - 1}), i -> substring(line, i, {ORDER})))").alias("gram"))


def _log_ratio(counts: DataFrame) -> DataFrame:
    """``gram, ratio``: log of its last character's probability if rejected over that if accepted."""
    table = counts.select("gram", F.lit(1 / ALPHABET).alias("p_good"), F.lit(1 / ALPHABET).alias("p_bad"))
    for n in range(1, ORDER + 1):
        tail, before = F.substring("gram", ORDER + 1 - n, n), F.substring("gram", ORDER + 1 - n, n - 1)
        seen = counts.groupBy(tail.alias("tail")).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        context = counts.groupBy(before.alias("before")).agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
        table = table.withColumns({"tail": tail, "before": before}).join(seen, "tail").join(context, "before")
        table = table.select("gram", *[((F.col(k) + PRIOR * F.col(f"p_{k}")) / (F.col(f"all_{k}") + PRIOR)).alias(f"p_{k}") for k in ("good", "bad")])
    return table.select("gram", F.log(F.col("p_bad") / F.col("p_good")).alias("ratio"))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, rejected_words: Sequence[str] = REJECTED_WORDS, examples: DataFrame | None = None) -> DataFrame:
    """Verdict for each URL: ``page_id, host, path, rule, verdict, score``, one row per row of ``pages``.

    The models learn from ``examples`` (``url, rejected``), such as URLs that people have judged. Without any given, the URLs of ``pages``
    serve as examples: rejected ones are those with one of ``rejected_words`` in their host.
    ``score`` is the log-likelihood difference for each character. The margin lies
    midway between the highest scores of accepted and the lowest of rejected examples, a hundredth of
    each left aside. Without examples of both kinds, and for URLs without a host, the models allow.
    Repeated rows and null ids are kept. A URL with examples of both kinds counts as rejected. Other columns are ignored.
    An empty table gives no rows.
    """
    host, path = host_and_path("url")
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    if examples is None:
        bad = F.arrays_overlap(F.split("host", "[^a-z]+"), F.lit(list(rejected_words)))
        known = urls.select("host", "path", bad.alias("rejected"))
    else:
        # URLs without a label add their character sequences to the model, but no counts.
        known = urls.select("host", "path", F.lit(None).cast("boolean").alias("rejected")).unionByName(examples.select(host.alias("host"), path.alias("path"), "rejected"))
    lines = known.groupBy("host", "path").agg(F.max("rejected").alias("rejected")).where("host <> ''")
    lines = stored(lines.withColumn("line", F.concat("host", "path")), "url-lines")
    counts = _grams(lines, "rejected").groupBy("gram").agg(F.count_if(~F.col("rejected")).alias("good"), F.count_if("rejected").alias("bad"))
    ratios = stored(_log_ratio(stored(counts, "url-counts")), "url-model")
    scores = stored(_grams(lines, "host", "path", "rejected").join(ratios, "gram").groupBy("host", "path", "rejected").agg(F.avg("ratio").alias("score")), "url-scores")
    ends = scores.agg(*[F.percentile_approx(F.when(F.col("rejected") == kind, F.col("score")), at, 10_000) for kind, at in ((False, 0.99), (True, 0.01))]).first()
    margin = None if None in tuple(ends) else sum(ends) / 2
    rule, verdict = matching_rule(rules)
    blocked = F.coalesce(F.col("score") > F.lit(margin).cast("double"), F.lit(False))
    return urls.join(scores.drop("rejected"), ["host", "path"], "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, F.when(blocked, "block").otherwise("allow")).alias("verdict"), "score"
    )


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts for the URLs of all pages."""
    return judge(read_table(spark, tables_dir, "pages"))
