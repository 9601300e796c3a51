"""Token ids of texts in length-delimited binary files, with an offset index for reads in any order.

Each text is one record, framed as in TFRecord files: the payload's length (8 bytes), a masked
checksum of the length, the payload (the ids, little-endian) and a masked checksum of the payload.
Checksums are CRC-32C. A record can so be read and checked alone.

Tasks write the files through pyarrow's file systems (local, HDFS, S3, GCS) under names of their own. A repeated task
writes new files; only those that the index names count. The index is a Parquet table written by
Spark, so it appears when all files are complete.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heatsheet.llm.storage import stored
from heatsheet.llm.words import Words, blocks
from heatsheet.sources.store import hadoop_fs
from heatsheet.sources.tables import bounded_broadcast, new_run_dir, read_table

#: A file is closed at this size.
FILE_BYTES = 1 << 27
#: Words whose ids a worker process remembers, in about 200 bytes each.
KNOWN_WORDS = 1_500_000
BLOCK = 1 << 23


# checksums --------------------------------------------------------------------


def _zeros_after(state: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Checksum states after as many more zero bytes as ``table`` stands for."""
    return table[0][state & 255] ^ table[1][state >> 8 & 255] ^ table[2][state >> 16 & 255] ^ table[3][state >> 24]


@lru_cache(maxsize=1)
def _tables(levels: int = 40) -> tuple[np.ndarray, list[np.ndarray]]:
    """The state after each single byte, and tables for 1, 2, 4, 8... zero bytes."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = (byte >> 1) ^ np.where(byte & 1, np.uint32(0x82F63B78), np.uint32(0))  # the polynomial of CRC-32C
    low = np.arange(256, dtype=np.uint32)
    zeros = [np.stack([byte, *(low << 8 * k >> 8 for k in (1, 2, 3))])]
    while len(zeros) < levels:
        zeros.append(np.stack([_zeros_after(t, zeros[-1]) for t in zeros[-1]]))
    return byte, zeros


def masked_crc32c(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The masked CRC-32C of the bytes ``data[s:e]`` for each pair of ``start`` and ``end``.

    Slices of similar length are laid out as rows and halved together: the checksum of two
    parts follows from those of each part. Zero bytes in front of a slice don't count.
    """
    byte, zeros = _tables()
    size = end - start
    state = np.full(len(size), 0xFFFFFFFF, np.uint32)
    for k in range(int(size.max(initial=0)).bit_length()):
        state = np.where(size >> k & 1, _zeros_after(state, zeros[k]), state)
    level = np.ceil(np.log2(np.maximum(size, 1))).astype(int)
    for k in np.unique(level):
        rows = np.flatnonzero((level == k) & (size > 0))
        for at in range(0, len(rows), max(1, (1 << 21) >> k)):
            own = rows[at : at + max(1, (1 << 21) >> k)]
            place = end[own][:, None] - (1 << k) + np.arange(1 << k)
            part = np.where(place >= start[own][:, None], byte[data[np.maximum(place, 0)]], np.uint32(0))
            for half in range(k):
                part = _zeros_after(part[:, ::2], zeros[half]) ^ part[:, 1::2]
            state[own] ^= part[:, 0]
    crc = ~state
    return (crc >> 15 | crc << 17) + np.uint32(0xA282EAD8)


# encoding ---------------------------------------------------------------------


def _ragged(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one after another."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def _pieces(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Words cut between ASCII letters and the marks ``. , ; : ! ?`` next to them, and how many pieces each text has."""
    kinds = np.zeros(256, np.uint8)
    kinds[[*b"\t\n\v\f\r "]], kinds[[*range(65, 91), *range(97, 123)]], kinds[[*b".,;:!?"]] = 1, 2, 4
    kind = kinds[words.data]
    cut = np.flatnonzero((kind[1:] | kind[:-1]) == 6) + 1
    cut = cut[~np.isin(cut, words.offsets, assume_unique=True)] if len(cut) else cut
    start, end = (np.sort(np.concatenate([edge, cut])) for edge in (words.start, words.end))
    edges = np.concatenate([[0], np.cumsum(end - start)])
    column = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(edges), pa.py_buffer(words.data[kind != 1]))
    return column, np.diff(np.searchsorted(start, words.offsets))


class Encoder:
    """Texts to token ids; with ``by_word``, words and marks are encoded one by one and remembered.

    That gives the same ids if the tokenizer drops white space and separates letters from marks.
    """

    def __init__(self, path: str, by_word: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one thread for each task
        self.tokenizer, self.by_word = Tokenizer.from_file(path), by_word
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._forget()
        # What the tokenizer does to a text before it looks for tokens is skipped for words of a to z if it leaves these alone.
        letters, tokenizer = "abcdefghijklmnopqrstuvwxyz", self.tokenizer
        same = tokenizer.normalizer is None or tokenizer.normalizer.normalize_str(letters) == letters
        same = same and (tokenizer.pre_tokenizer is None or tokenizer.pre_tokenizer.pre_tokenize_str(letters) == [(letters, (0, 26))])
        self.plain = Tokenizer(tokenizer.model) if same else None

    def _forget(self) -> None:
        self.known: dict[str, int] = {}  # word to its place in the next two
        self.size, self.flat = np.zeros(0, np.int64), np.zeros(0, self.kind)

    def _ids(self, texts: list[str], tokenizer: Tokenizer | None = None) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each text has, and all ids."""
        found = [e.ids for e in (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        return size, np.fromiter(chain.from_iterable(found), self.kind, size.sum())

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``row, ids, counts`` for blocks of whole texts: the ids of all texts from ``row`` on, each closed by ``end_id``, and how many each has."""
        for row, words in blocks(texts, BLOCK):
            n = len(words.first) - 1
            if self.by_word:
                column, each = _pieces(words)
                column = column.dictionary_encode()
                order = self._remembered(column.dictionary.to_pylist())[column.indices.to_numpy()]
                size, flat = self.size, self.flat
            else:
                size, flat = self._ids(texts.slice(row, n).fill_null("").to_pylist())
                order, each = np.arange(n), np.ones(n, np.int64)
            size, flat = np.append(size, 1), np.append(flat, np.array(end_id, self.kind))
            order = np.insert(order, np.cumsum(each), len(size) - 1)
            count = size[order]
            total = np.concatenate([[0], np.cumsum(count)])
            yield row, flat[_ragged((np.cumsum(size) - size)[order], count)], np.diff(total[np.concatenate([[0], np.cumsum(each + 1)])])

    def _remembered(self, words: list[str]) -> np.ndarray:
        """The place of each word in ``size``; new words are added."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self._forget()
            new = words
        plain = [self.plain is not None and w.isascii() and w.isalpha() and w.islower() for w in new]
        for simple in (True, False):
            own = [w for w, p in zip(new, plain, strict=True) if p == simple]
            size, flat = self._ids(own, self.plain if simple else None)
            self.known.update(zip(own, range(len(self.size), len(self.size) + len(own)), strict=True))
            self.size, self.flat = np.concatenate([self.size, size]), np.concatenate([self.flat, flat])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))


@lru_cache(maxsize=2)
def encoder(path: str, by_word: bool) -> Encoder:
    """One encoder for all tasks that a worker process runs."""
    return Encoder(path, by_word)


# files ------------------------------------------------------------------------


def frames(ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The framed records of consecutive sequences as bytes, and where each record ends."""
    data, size = ids.view(np.uint8), counts * ids.itemsize
    end = np.cumsum(size)
    lengths = size.astype("<u8").view(np.uint8)
    n = np.arange(len(size)) * 8
    checks = [masked_crc32c(lengths, n, n + 8), masked_crc32c(data, end - size, end)]
    stop = np.cumsum(size + 16)
    out, body = np.empty(int(stop[-1]) if len(stop) else 0, np.uint8), np.ones(int(stop[-1]) if len(stop) else 0, bool)
    begin = stop - size - 16
    for at, value, width in ((begin, lengths, 8), (begin + 8, checks[0].astype("<u4").view(np.uint8), 4), (stop - 4, checks[1].astype("<u4").view(np.uint8), 4)):
        place = (at[:, None] + np.arange(width)).ravel()
        out[place], body[place] = value, False
    out[body] = data
    return out, stop


def write_records(docs: DataFrame, path: str, tokenizer: str, end_id: int, by_word: bool = False) -> DataFrame:
    """Write the token ids of every text under ``path``, by ascending ``doc_id``, and return the index.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored. Every text is closed by ``end_id``; null
    and empty texts consist of it alone. Rows without an id come first, and repeated rows are
    records of their own. The index has a row for each record: ``doc_id, start`` (ids of all records
    before it), ``n_tokens, file, offset`` (where the record begins) and ``length`` (bytes of its payload). No
    rows give an empty index.
    """
    system, place = hadoop_fs(docs.sparkSession, path)
    root = system.makeQualified(place).toString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encode = TaskContext.get(), encoder(tokenizer, by_word)
        files, folder = fs.FileSystem.from_uri(root)
        files.create_dir(folder, recursive=True)
        out, number, offset, start = None, 0, 0, 0
        for batch in batches:
            for row, ids, counts in encode.encode(batch["text"], end_id):
                data, stop = frames(ids, counts)
                if out is None or offset > FILE_BYTES:
                    if out:
                        out.close()
                    name, number, offset = f"{task.partitionId():07d}-{number:05d}-{task.taskAttemptId()}.tfrecord", number + 1, 0
                    out = files.open_output_stream(f"{folder}/{name}")
                out.write(data)
                size, before = counts * ids.itemsize, np.cumsum(counts) - counts
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(counts)), pa.array(np.full(len(counts), task.partitionId(), np.int32)), pa.array(start + before), pa.array(counts), pa.array([f"{root}/{name}"] * len(counts)), pa.array(offset + stop - size - 16), pa.array(size)],
                    names=["doc_id", "part", "start", "n_tokens", "file", "offset", "length"],
                )
                start, offset = start + int(counts.sum()), offset + len(data)
        if out:
            out.close()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = ["doc_id", F.xxhash64("text")]  # the second deals out many rows with one id
    records = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, "doc_id long, part int, start long, n_tokens long, file string, offset long, length long")
    records = stored(records, "token-records")
    parts = records.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = parts.select("part", F.expr("sum(total) OVER (ORDER BY part) - total").alias("before"))  # a row for each task
    return stored(records.join(bounded_broadcast(before), "part").withColumn("start", F.col("start") + F.col("before")).drop("part", "before"), "token-index")


def _payloads(index: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The ids of each indexed record, read from its file and checked. Neighbours in a file are read together."""
    names, offsets, lengths = index["file"].to_pylist(), index["offset"].to_numpy(), index["length"].to_numpy()
    counts = index["n_tokens"].to_numpy()
    follows = [i > 0 and names[i] == names[i - 1] and offsets[i] == offsets[i - 1] + lengths[i - 1] + 16 for i in range(len(names))]
    at, source, name = 0, None, None
    while at < len(names):
        to = at + 1
        while to < len(names) and follows[to] and offsets[to] - offsets[at] < BLOCK:
            to += 1
        if names[at] != name:
            name = names[at]
            files, place = fs.FileSystem.from_uri(name)
            source = files.open_input_file(place)
        size = lengths[at:to]
        data = np.frombuffer(source.read_at(int(size.sum()) + 16 * (to - at), int(offsets[at])), np.uint8)
        stop = np.cumsum(size + 16)
        if len(data) != stop[-1]:
            raise ValueError(f"{name} is cut off")
        begin = stop - size - 16
        number = lambda places, width: data[(places[:, None] + np.arange(width)).ravel()].view(f"<u{width}")
        sound = number(begin, 8) == size.astype(np.uint64)
        sound &= number(begin + 8, 4) == masked_crc32c(data, begin, begin + 8)
        sound &= number(stop - 4, 4) == masked_crc32c(data, begin + 12, stop - 4)
        if not sound.all():
            raise ValueError(f"{name} has a damaged record at {offsets[at + int(np.argmin(sound))]}")
        for i in range(to - at):
            yield np.frombuffer(data[begin[i] + 12 : stop[i] - 4].tobytes(), f"<u{size[i] // counts[at + i]}")
        at = to


def read_records(index: DataFrame) -> DataFrame:
    """The sequences that the rows of ``index`` point to, in its order: ``doc_id, start, n_tokens, ids``.

    ``index`` may be any selection and order of an index's rows. A damaged record stops the job with its file and offset.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                ids = pa.array([x.astype(np.int32) for x in _payloads(batch)], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"], ids], names=["doc_id", "start", "n_tokens", "ids"])

    return index.mapInArrow(run, "doc_id long, start long, n_tokens long, ids array<int>")


def record_checksums(index: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` from the files: the CRC-32 of each sequence as unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(x), zlib.crc32(x.astype("<u4"))) for x in _payloads(batch)]
            count, crc = (pa.array([f[i] for f in found], pa.int64()) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], count, crc], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return index.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the token ids of all documents and list the records as read back from the files.

    ``tokenizer`` is a file of the tokenizers library whose tokenizer drops white space; by default ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return record_checksums(write_records(read_table(spark, tables_dir, "documents"), new_run_dir(spark, "tokens"), tokenizer, end_id, by_word=True))
