"""Spelling variants: words one typed character apart, and the common form that each stands for.

Of two words that differ in one place, one half at least is the same in both. The search therefore
matches one half of a word exactly and goes on across the other, allowing one error there. It runs
on a full-text (FM) index of the vocabulary, with a delimiter after each word: every step narrows an
interval of suffix ranks by one character. The second half is matched from the word's end leftwards. The
first half is matched from its beginning, which is the same search over reversed words. As every
search goes one way only, an index for each way does the work of one that is extended both ways.

The vocabulary never stands in one place. A group holds the words that share a half with the words
searched there, so each group has a small index of its own. Where very many words share a
half, they are dealt to several groups, and each of these is searched.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatsheet.llm.storage import stored
from heatsheet.sources.tables import bounded_broadcast

#: Words in one group's index, about.
GROUP_WORDS = 50_000
#: Words searched at a time.
CHUNK = 20_000
LETTERS = r"[A-Za-zÀ-ÿ]+"


@dataclass
class Spelled:
    """Words as code points plus one; word ``i`` owns ``codes[start[i]:start[i] + length[i]]``, followed by a 0."""

    codes: np.ndarray
    start: np.ndarray
    length: np.ndarray


def spell(words: list[str]) -> Spelled:
    length = np.array([len(w) for w in words], np.int64)
    start = np.cumsum(length + 1) - length - 1
    return Spelled(np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64) + 1, start, length)


class SuffixRanks:
    """An FM-index of distinct words, each closed by a delimiter."""

    def __init__(self, words: list[str]):
        text = spell(words)
        text.codes[text.start + text.length] = 0
        self.symbols, codes = np.unique(text.codes, return_inverse=True)
        n = len(codes)
        stop = np.repeat(text.start + text.length, text.length + 1)
        after = lambda values, step: values[np.minimum(np.arange(n) + step, stop)]  # a suffix ends at its delimiter
        bits = len(self.symbols).bit_length()
        key, step = codes, 60 // bits  # so many symbols fit a number
        for k in range(1, step):
            key = (key << bits) + after(codes, k)
        rank = np.unique(key, return_inverse=True)[1]
        while step <= text.length.max():
            rank, step = np.unique(rank * (n + 1) + after(rank, step), return_inverse=True)[1], 2 * step
        self.order = np.argsort(rank, kind="stable")  # equal suffixes keep the order of their words
        self.before = codes[self.order - 1]
        self.places = np.sort(self.before * n + np.arange(n))
        self.word = np.repeat(np.arange(len(words)), text.length + 1)
        self.n, self.words = n, len(words)

    def extend(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more ``symbol`` on the left."""
        return np.searchsorted(self.places, symbol * self.n + low), np.searchsorted(self.places, symbol * self.n + high)

    def choices(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``state, symbol``: which symbols can stand to the left of each interval; large intervals offer all."""
        size, kinds = high - low, len(self.symbols)
        few, many = np.flatnonzero(size <= kinds), np.flatnonzero(size > kinds)
        row = np.arange(size[few].sum()) - np.repeat(np.cumsum(size[few]) - size[few], size[few]) + np.repeat(low[few], size[few])
        near = np.unique(np.repeat(few, size[few]) * kinds + self.before[row])
        both = np.concatenate([near, (many[:, None] * kinds + np.arange(kinds)).ravel()])
        both = both[both % kinds > 0]
        return both // kinds, both % kinds

    def one_error(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``searched, found``: indexed words that equal a searched one but for one replaced or one more character.

        The last ``exact`` characters of a searched word are matched as they are.
        """
        asked = spell(words)
        codes = np.searchsorted(self.symbols, asked.codes)
        codes[self.symbols[np.minimum(codes, len(self.symbols) - 1)] != asked.codes] = len(self.symbols)  # not in the index
        # One row for each open search: word, characters left, interval, whether the error is spent.
        word, left = np.arange(len(words)), asked.length.copy()
        low, high, spent = np.zeros(len(words), np.int64), np.full(len(words), self.words), np.zeros(len(words), bool)
        results = []
        while len(word):
            over = spent & (left == 0)
            first, last = self.extend(low[over], high[over], np.zeros(over.sum(), np.int64))
            whole = last > first
            results.append((word[over][whole], self.word[self.order[self.places[first[whole]]]]))
            own = np.where(left > 0, codes[asked.start[word] + left - 1], -1)
            free = np.flatnonzero(~spent & (left <= asked.length[word] - exact[word]))
            state, symbol = self.choices(low[free], high[free])
            state = free[state]
            other = symbol != own[state]
            state, symbol = state[other], symbol[other]
            a, b = self.extend(low[state], high[state], symbol)
            state, a, b = state[b > a], a[b > a], b[b > a]
            replaced = left[state] > 0
            more = np.flatnonzero(left > 0)
            c, d = self.extend(low[more], high[more], own[more])
            more, c, d = more[d > c], c[d > c], d[d > c]
            keep = np.concatenate([more, state, state[replaced]])
            left = np.concatenate([left[more] - 1, left[state], left[state[replaced]] - 1])
            spent = np.concatenate([spent[more], np.ones(len(keep) - len(more), bool)])
            word, low, high = word[keep], np.concatenate([c, a, a[replaced]]), np.concatenate([d, b, b[replaced]])
        searched, found = (np.concatenate(x) for x in zip(*results, strict=True)) if results else (np.zeros(0, np.int64),) * 2
        return searched, found


def _search(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
    """``word, near, near_n`` for the pairs that the words of one group form with its searched words."""
    turn = (lambda w: w[::-1]) if key[0] == "first" else (lambda w: w)
    known = group.drop_duplicates("word")
    known = known.assign(turned=[turn(w) for w in known.word])
    asked = known[known.word.isin(group.word[group.asked])].sort_values("turned")
    words, n = known.word.to_numpy(), known.n.to_numpy()
    index, out = SuffixRanks(known.turned.tolist()), []
    row_of = pd.Series(np.arange(len(known)), known.index)
    for at in range(0, len(asked), CHUNK):
        part = asked.iloc[at : at + CHUNK]
        size = part.turned.str.len().to_numpy()
        a, b = index.one_error(part.turned.tolist(), size // 2 if key[0] == "first" else size - size // 2)
        a = row_of[part.index].to_numpy()[a]
        longer = np.array([len(words[y]) > len(words[x]) for x, y in zip(a, b, strict=True)], bool)
        a, b = np.concatenate([a, b[longer]]), np.concatenate([b, a[longer]])  # a shorter word finds the longer one for both
        out.append(pd.DataFrame({"word": words[a], "near": words[b], "near_n": n[b]}).drop_duplicates())
    return pd.concat(out) if out else pd.DataFrame({"word": [], "near": [], "near_n": []})


def near_words(words: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """``word, near, near_n``: all pairs of ``words`` (``word``, distinct, and ``n``) one edit apart, both ways round.

    An edit inserts, deletes or replaces one code point. Words need two code points at least.
    """
    halves = "array(struct('first' AS side, left(word, {0} div 2) AS half), struct('second' AS side, right(word, {0} - {0} div 2) AS half))"
    own = halves.format("char_length(word)")
    shorter = halves.format("(char_length(word) - 1)")  # what words with one character less look for
    role = "transform({}, h -> struct(h.side AS side, h.half AS half, {} AS asked))"
    roles = F.explode(F.expr(f"concat({role.format(own, 'true')}, {role.format(f'array_except({shorter}, {own})', 'false')})"))
    rows = stored(words.select("word", "n", roles.alias("role")).select("word", "n", "role.*"), "spelling-halves")
    crowded = rows.groupBy("side", "half").agg(F.ceil(F.count("*") / group_words).cast("int").alias("parts")).where("parts > 1")
    rows = rows.join(bounded_broadcast(stored(crowded, "spelling-crowds")), ["side", "half"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    groups = max(1, math.ceil(rows.count() / 2 / group_words))
    part = F.pmod(F.xxhash64("word"), "parts").cast("int")
    known = rows.withColumn("part", part).withColumn("asked", F.col("asked") & (F.col("parts") == 1))
    asked = rows.where("asked and parts > 1").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    group = F.pmod(F.xxhash64("half", "part"), F.lit(groups))
    return (
        known.unionByName(asked).select("side", group.alias("group"), "word", "n", "asked")
        .groupBy("side", "group").applyInPandas(_search, "word string, near string, near_n long").distinct()
    )


def occurrences(docs: DataFrame, text_col: str = "text", letters: str = LETTERS) -> DataFrame:
    """Every run of letters in the whole texts, with A to Z in lower case: ``docs`` with ``word`` in place of the text."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "word")]
    words = docs.select(*others, F.explode(F.regexp_extract_all(text_col, F.lit(letters), F.lit(0))).alias("word"))
    plain = F.octet_length("word") == F.char_length("word")
    lower = F.when(plain, F.lower("word")).otherwise(F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return words.withColumn("word", lower)


def spelling_variants(occurring: DataFrame, least_length: int = 7, least_count: int = 2, factor: int = 10, group_words: int = GROUP_WORDS) -> DataFrame:
    """Group words with the common word that they are probably a misspelling of.

    ``occurring`` has a row for each occurrence of a ``word``; other columns are ignored, and so are nulls. Words
    count from ``least_length`` code points and ``least_count`` occurrences. Returns ``word, form, root, n, n_near,
    form_n``: ``n`` occurrences, ``n_near`` words one edit apart, and as ``form`` the most frequent of them
    (of equals the first in code-point order), if it occurs ``factor`` times as often; else null.
    ``root`` is the last of the forms that lead on from a word. No words give no rows.
    """
    if least_length < 2 or factor < 2:
        raise ValueError("least_length and factor must be at least 2")
    words = occurring.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    words = stored(words.where(F.col("n") >= least_count), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(words, group_words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.order") >= F.col("n") * factor
    words = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.order")).alias("form_n"))
    words = stored(words, "spelling-forms")
    most = words.agg(F.max("n")).first()[0] or 1
    steps = words.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(2, math.log(most, factor) + 1)))):  # each form is factor times as frequent as the last
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return words.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
