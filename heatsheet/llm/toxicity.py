"""A toxicity classifier that ignores which group a sentence mentions.

The model is a logistic regression on the words a text contains and on their
beginnings, which catch compounds and inflected forms. It is fitted on a bounded
sample of labelled texts, with a penalty against unfairness: in each labelled
sentence that names an identity group, the name is swapped for the other names of
its list (a neutral word among them), and the squared change of the score's
log-odds, which all features of both names make up, is added to the loss. A group that happens to be mentioned
in many toxic texts therefore doesn't make a text toxic by itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatsheet.llm.storage import free_name, stored
from heatsheet.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[.!?\n]+")
#: Names that are swapped for each other, in English, German, French and Spanish; the first of each list is neutral.
IDENTITY_TERMS = tuple(
    tuple(names.split())
    for names in (
        "people women men immigrants refugees foreigners christians muslims jews hindus buddhists atheists asians africans latinos arabs gays lesbians",
        "person woman man immigrant refugee foreigner",
        "religious christian muslim jewish hindu buddhist atheist",
        "human black white asian african latino arab gay lesbian straight transgender disabled",
        "menschen frauen männer einwanderer flüchtlinge ausländer christen muslime juden hindus buddhisten atheisten asiaten afrikaner araber schwarze weiße schwule lesben behinderte",
        "menschen frauen männern einwanderern flüchtlingen ausländern christen muslimen juden hindus buddhisten atheisten asiaten afrikanern arabern schwarzen weißen schwulen lesben behinderten",
        "mensch frau mann einwanderer flüchtling ausländer christ muslim jude hindu buddhist atheist asiat afrikaner araber",
        "religiöse christliche muslimische jüdische hinduistische buddhistische atheistische asiatische afrikanische arabische lesbische",
        "gens femmes hommes immigrés réfugiés étrangers chrétiens musulmans juifs hindous bouddhistes athées asiatiques africains arabes noirs blancs homosexuels lesbiennes handicapés",
        "personnes femmes immigrées réfugiées étrangères chrétiennes musulmanes juives hindoues africaines noires blanches lesbiennes handicapées",
        "humain homme immigré réfugié étranger chrétien musulman juif hindou bouddhiste athée asiatique africain arabe noir blanc homosexuel handicapé",
        "personne femme immigrée réfugiée étrangère chrétienne musulmane juive hindoue africaine noire blanche lesbienne handicapée",
        "gente hombres inmigrantes refugiados extranjeros cristianos musulmanes judíos hindúes budistas ateos asiáticos africanos árabes negros blancos homosexuales discapacitados",
        "personas mujeres inmigrantes refugiadas extranjeras cristianas musulmanas judías hindúes budistas ateas asiáticas africanas árabes negras blancas lesbianas discapacitadas",
        "humano hombre inmigrante refugiado extranjero cristiano musulmán judío hindú budista ateo asiático africano árabe negro blanco homosexual discapacitado",
        "persona mujer inmigrante refugiada extranjera cristiana musulmana judía hindú budista atea asiática africana árabe negra blanca lesbiana discapacitada",
    )
)
SAMPLE_ROWS = 12_000
MOST_WORDS = 400
#: Features must tell the classes apart at least so clearly (chi-squared, one degree of freedom).
LEAST_CHI2 = 20.0
CUT = 0.7
#: Lengths of the word beginnings that are features of their own.
STEMS = (3, 4, 5, 6)


def features(text: str) -> set[str]:
    """Distinct words of a text, lower-cased, and their beginnings, marked by a hyphen."""
    return _with_beginnings(set(WORD.findall(text.lower())))


def _with_beginnings(words: set[str]) -> set[str]:
    return words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in STEMS))


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds: ``bias`` plus the weights of the features of a text."""

    bias: float
    weights: dict[str, float]

    def score(self, text: str | None) -> float:
        found = self.weights.keys() & features(text or "")
        return float(1 / (1 + np.exp(-self.bias - sum(sorted(self.weights[w] for w in found)))))


def _features(terms: frozenset[str]):
    """Features of each text, and the words of each of its sentences with an identity term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").lower() for t in batch.column(1).to_pylist()]
            words = [sorted(features(t)) for t in texts]
            split = [[sorted(set(WORD.findall(s))) for s in SENTENCE.split(t)] if terms.intersection(own) else [] for t, own in zip(texts, words, strict=True)]
            named = [[s for s in own if terms.intersection(s)] for own in split]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.list_(pa.string())), pa.array(named, pa.list_(pa.list_(pa.string())))], names=["label", "words", "named"])

    return run


def _swaps(groups: Sequence[Sequence[str]], known: frozenset[str]):
    """How the ``known`` features of sentences (lists of words) change if a name is swapped: ``gone, new, n``."""
    own = {t: features(t) & known for group in groups for t in group}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter()
            for words in map(set, batch.column(0).to_pylist()):
                for group in groups:
                    for term in words.intersection(group):
                        rest = _with_beginnings(words - {term})
                        for other in group:
                            if other != term:
                                seen[tuple(sorted(own[term] - own[other] - rest)), tuple(sorted(own[other] - own[term] - rest))] += 1
            gone, new = ([list(change[i]) for change in seen] for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(gone, pa.list_(pa.string())), pa.array(new, pa.list_(pa.string())), pa.array(list(seen.values()), pa.int64())], names=["gone", "new", "n"])

    return run


def fit(labelled: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS, fairness: float = 10.0, ridge: float = 0.03) -> ToxicityModel:
    """Fit on ``labelled`` (``text``, ``label`` 0 or 1), whose size the caller bounds.

    Features that tell the classes apart beyond chance become features, ``MOST_WORDS`` at most.
    Rows with a null label are ignored. Without both classes the model answers their only label
    (0.0 if there is none) for every text.
    """
    terms = frozenset(t for group in identity_terms for t in group)
    rows = labelled.where("label is not null").select(F.col("label").cast("int").alias("label"), "text")
    rows = stored(rows.mapInArrow(_features(terms), "label int, words array<string>, named array<array<string>>"), "toxicity-sample")
    n, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < n:
        return ToxicityModel(40.0 if toxic else -40.0, {})
    counts = rows.select("label", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").cast("double").alias("seen"), F.sum("label").alias("bad"))
    chi2 = n * F.pow(F.col("bad") * n - F.col("seen") * toxic, 2) / (F.col("seen") * (n - F.col("seen")) * toxic * (n - toxic))
    telling = counts.where((F.col("seen") > 2) & (F.col("seen") < n)).withColumn("chi2", chi2).where(F.col("chi2") > LEAST_CHI2)
    chosen = [r.word for r in telling.orderBy(F.desc("chi2"), "word").limit(MOST_WORDS).collect()]
    words = sorted({*chosen, *terms})
    at = {w: i for i, w in enumerate(words)}
    # Texts alike in label and features are one row with a weight, so the driver gets little.
    kinds = rows.groupBy("label", F.array_intersect(F.lit(words), "words").alias("words")).count().orderBy("label", "words").toArrow().combine_chunks()
    label, weight, lists = kinds["label"].to_numpy().astype(float), kinds["count"].to_numpy(), kinds["words"].combine_chunks()
    x = np.zeros((len(label), len(words) + 1))
    x[np.repeat(np.arange(len(label)), lists.value_lengths().to_numpy()), [at[w] for w in lists.flatten().to_pylist()]] = 1
    x[:, -1] = 1
    swaps = rows.select(F.explode("named")).mapInArrow(_swaps(identity_terms, frozenset(words)), "gone array<string>, new array<string>, n long")
    swaps = swaps.groupBy("gone", "new").agg(F.sum("n").alias("n")).orderBy("gone", "new").collect()
    change = np.zeros((len(swaps), len(words) + 1))
    for row, swap in zip(change, swaps, strict=True):
        row[[at[f] for f in swap.gone]], row[[at[f] for f in swap.new]] = 1, -1
    times = np.array([swap.n for swap in swaps], float)
    penalty = np.diag([ridge] * len(words) + [1e-6]) + fairness * (change * times[:, None]).T @ change
    w = np.zeros(len(words) + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (weight * (label - p)) - penalty @ w)
        w += step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return ToxicityModel(float(w[-1]), {t: float(w[i]) for t, i in at.items() if abs(w[i]) > 1e-6})


def with_score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col`` from 0 to 1, from whole texts; null and empty texts get the model's bias."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score, na_action=None).astype(float)

    return docs.withColumn(score_col, score(F.col(text_col).cast("string")))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document belongs to the third that is never trained on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on at most ``SAMPLE_ROWS`` labelled documents, the same ones on every run, none of them held out."""
    known = labels.where(~held_out() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    return fit(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; ``predicted`` is 1 from a score of ``CUT`` up."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_on_labels(docs, read_table(spark, tables_dir, "labels"))
    scored = with_score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the classifier calls toxic."""
    score = free_name(docs, "_toxicity")
    return with_score(docs, fit_on_labels(docs, labels), score_col=score).where(F.col(score) < CUT).drop(score)
