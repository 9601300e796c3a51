"""Removal of long word sequences that occur more than once in a corpus.

Seed and extend, without pairs of documents:

1. Seeds. Of every window of ``length`` words, the run of ``SEED_WORDS`` words with the
   smallest hash is its anchor (winnowing). Equal windows have equal anchors at equal
   distances, so a repeat can only be found around a repeated anchor.
2. Contexts. Neighbouring windows with one anchor form its context: the text that a
   match may reach in both directions. If a whole context occurs twice, all its windows repeat.
3. Extension. Where an anchor repeats in different contexts, one example of each context
   is compared with the others window by window, which tells how far the match reaches
   to either side. Each context then carries a bit for each repeated window.
4. Overlapping repeated windows merge into the maximal repeats, which are cut out.

A passage that a third of all documents share is one row for each document in partial
counts and in joins that adaptive execution can split; its copies never meet in pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heatsheet.llm.storage import stored
from heatsheet.llm.words import Words, blocks, run_hashes, word_hashes
from heatsheet.sources.tables import read_table

SEED_WORDS = 6
#: Windows that share an anchor fit the bits of a long up to this window length.
LONGEST = 62 + SEED_WORDS


def _windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the first words of all windows that lie within one text, and their texts."""
    counts = np.maximum(np.diff(words.first) - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + words.first[text]
    return word_hashes(words), start, text


def _contexts(words: Words, length: int) -> tuple[np.ndarray, ...]:
    """For each anchor: its hash, the hash of its context, its text, its first window (word of the text), its windows."""
    hashes, start, text = _windows(words, length)
    if not len(start):
        return (np.zeros(0, np.int64),) * 5
    n = np.arange(len(hashes) - SEED_WORDS + 1)
    seeds = run_hashes(hashes, n, n + SEED_WORDS)
    offered = np.lib.stride_tricks.sliding_window_view(seeds, length - SEED_WORDS + 1)
    anchor = start + np.concatenate([offered[start[i : i + 65536]].argmin(axis=1) for i in range(0, len(start), 65536)])
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
    size = np.diff(np.append(new, len(start)))
    context = run_hashes(hashes, start[new], start[new] + size - 1 + length)
    return seeds[anchor[new]], context, text[new], start[new] - words.first[text[new]], size


def _arrow(docs: DataFrame, schema: str | StructType, work: Callable[[pa.RecordBatch], Iterator[list]]) -> DataFrame:
    names = schema.names if isinstance(schema, StructType) else [x.split()[0] for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in work(batch):
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.mapInArrow(run, schema)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64), pa.int64())


def _find_contexts(docs: DataFrame, length: int) -> DataFrame:
    def work(batch: pa.RecordBatch) -> Iterator[list]:
        keys = batch.column(0).to_numpy()
        for row, words in blocks(batch.column(1)):
            seed, context, text, start, size = _contexts(words, length)
            if len(seed):
                yield [pa.array((seed >> np.uint64(32)).astype(np.uint32).view(np.int32)), _signed(context), pa.array(keys[row + text]), pa.array(start, pa.int32()), pa.array(size, pa.int32())]

    return _arrow(docs, "seed int, context long, key long, start int, size int", work)


def _compare(examples: DataFrame, length: int) -> DataFrame:
    """``window, context, nth``: the hash of every window of the contexts in ``found`` of each text."""

    def work(batch: pa.RecordBatch) -> Iterator[list]:
        found = batch.column(1)
        for row, words in blocks(batch.column(0)):
            own = found.slice(row, len(words.first) - 1)
            each = own.flatten()
            if not len(each):
                continue
            text = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
            context, start, size = (each.field(i).to_numpy() for i in range(3))
            nth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            first = np.repeat(start + words.first[text], size) + nth
            yield [_signed(run_hashes(word_hashes(words), first, first + length)), pa.array(np.repeat(context, size)), pa.array(nth, pa.int32())]

    return _arrow(examples, "window long, context long, nth int", work)


def _cut(docs: DataFrame, length: int) -> DataFrame:
    """``rest, text, n_words, n_removed``: the texts of ``docs`` (``rest, text, marks``) without the marked windows."""

    def work(batch: pa.RecordBatch) -> Iterator[list]:
        rest, marks = batch.column(0), batch.column(2)
        for row, words in blocks(batch.column(1)):
            own = marks.slice(row, len(words.first) - 1)
            each, n = own.flatten(), len(words.start)
            text = np.repeat(np.arange(len(own)), own.value_lengths().fill_null(0).to_numpy())
            start, mask = each.field(0).to_numpy(zero_copy_only=False), each.field(1).to_numpy(zero_copy_only=False)
            cover = np.zeros(n + 1, np.int64)
            for bit in range(length - SEED_WORDS + 1):
                at = (start + words.first[text])[(mask >> bit) & 1 == 1] + bit
                np.add.at(cover, at, 1)
                np.add.at(cover, at + length, -1)
            gone = np.cumsum(cover[:n]) > 0
            # A removed word goes with the white space before it.
            keep = np.zeros(len(words.data) + 1, np.int8)
            left = np.concatenate([[0], words.end[:-1]]) if n else words.end
            left = np.maximum(left, words.offsets[np.repeat(np.arange(len(own)), np.diff(words.first))])
            np.add.at(keep, left[gone], 1)
            np.add.at(keep, words.end[gone], -1)
            keep = np.cumsum(keep[:-1], dtype=np.int8) == 0
            offsets = np.concatenate([[0], np.cumsum(keep)])[words.offsets]
            texts = pa.LargeStringArray.from_buffers(len(own), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[keep].tobytes())).cast(pa.string())
            count = np.concatenate([[0], np.cumsum(gone)])[words.first]
            yield [rest.slice(row, len(own)), texts, pa.array(np.diff(words.first), pa.int64()), pa.array(np.diff(count), pa.int64())]

    schema = StructType([docs.schema["rest"], docs.schema["text"]]).add("n_words", "long").add("n_removed", "long")
    return _arrow(docs, schema, work)


def remove_repeats(docs: DataFrame, length: int = 35, text_col: str = "text") -> DataFrame:
    """Cut every word covered by a window of ``length`` words that also starts anywhere else in the corpus.

    Returns ``docs`` with the remaining text in ``text_col`` and the columns ``n_words`` (before) and
    ``n_removed``, which replace columns of those names. Every occurrence goes, the first one too,
    and so do repeats within one text. Kept words keep the white space before them. Null and empty
    texts give an empty text. Repeated rows are occurrences of their own, so their long texts
    go. Nulls in other columns are kept. No rows give no rows.
    """
    if not SEED_WORDS <= length <= LONGEST:
        raise ValueError(f"length must be from {SEED_WORDS} to {LONGEST}")
    others = [c for c in docs.columns if c not in (text_col, "n_words", "n_removed")]
    columns = [c for c in docs.columns if c in (*others, text_col)]
    rest = F.struct(*[F.col(f"`{c}`") for c in others], F.lit(0).alias("n_words"))  # never empty
    docs = docs.select(rest.alias("rest"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.xxhash64("text"))  # rows alike in text get the same result
    spots = stored(_find_contexts(docs.select("key", "text"), length), "repeat-anchors")
    contexts = spots.groupBy("context").agg(F.min("seed").alias("seed"), F.count("*").alias("times"), F.min(F.struct("key", "start", "size")).alias("at"))
    contexts = stored(contexts.select("context", "seed", "times", "at.*"), "repeat-contexts")
    unsettled = contexts.groupBy("seed").agg(F.count("*").alias("kinds"), F.min("times").alias("least")).where("kinds > 1 and least = 1")
    examples = contexts.join(unsettled.select("seed"), "seed").groupBy("key").agg(F.collect_list(F.struct("context", "start", "size")).alias("found"))
    examples = stored(examples, "repeat-examples")  # so that the join can split a text with many copies
    windows = stored(_compare(docs.join(examples, "key").select("text", "found"), length), "repeat-windows")
    again = windows.groupBy("window").agg(F.count_distinct("context").alias("n")).where("n > 1").select("window")
    partly = windows.join(again, "window").groupBy("context").agg(F.expr("bit_or(shiftleft(1L, nth))").alias("part"))
    whole = F.when(F.col("times") > 1, F.expr("shiftleft(1L, size) - 1"))
    repeated = contexts.join(partly, "context", "left").select("context", F.coalesce(whole, "part").alias("mask")).where("mask is not null")
    # Stored first, so that the next join reads plain shuffles, which adaptive execution splits at a context all texts share.
    repeated = stored(repeated, "repeat-masks")
    # Copies of a text share their key and their marks, so each mark is taken once.
    marks = spots.select("context", "key", "start").distinct().join(repeated, "context").groupBy("key").agg(F.collect_list(F.struct("start", "mask")).alias("marks"))
    marks = stored(marks, "repeat-marks")  # for the same reason as the examples
    left = _cut(docs.join(marks, "key", "left").select("rest", "text", "marks"), length)
    return left.select(*[F.col("text").alias(c) if c == text_col else F.col(f"rest.`{c}`") for c in columns], "n_words", "n_removed")


def repeat_digest(spark: SparkSession, tables_dir: str, length: int = 35) -> DataFrame:
    """All documents without their repeats: ``doc_id, n_words, n_removed`` and the SHA-256 of the kept words, joined by one space."""
    docs = read_table(spark, tables_dir, "documents")
    kept = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(docs.select("doc_id", "text"), length).select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))
