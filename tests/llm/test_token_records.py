"""Token files against whole-text encoding and a plain reading of the format, on made-up texts."""

import os
import random
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heatsheet.llm import token_records
from heatsheet.sources.tables import new_run_dir

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", " \n\t", "One two  THREE", "x", "can't  stop\nwon't", "É é 日本 123 ab c", "<|endoftext|> end", "ΟΔΥΣΣΕΥΣ ΟΔΟΣ", "a " * 40_000, "same text", "same text"]


def masked(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for b in data:
        crc ^= b
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    crc ^= 0xFFFFFFFF
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def test_checksums():
    draw = random.Random(1)
    data = np.frombuffer(draw.randbytes(5000), np.uint8)
    start = np.array([draw.randrange(2500) for _ in range(60)])
    end = start + np.array([0, 1, 2, 3, 4, 5, *(draw.randrange(2500) for _ in range(54))])
    assert token_records.masked_crc32c(data, start, end).tolist() == [masked(data[s:e].tobytes()) for s, e in zip(start, end, strict=True)]
    numbers = np.frombuffer(b"123456789", np.uint8)
    crc = (int(token_records.masked_crc32c(numbers, np.array([0]), np.array([9]))[0]) - 0xA282EAD8) & 0xFFFFFFFF
    assert (crc >> 17 | crc << 15) & 0xFFFFFFFF == 0xE3069283  # the published check value of CRC-32C


@pytest.mark.parametrize("name,by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_records_hold_every_text(spark, name, by_word, monkeypatch):
    path, whole = os.path.join(FOLDER, name), Tokenizer.from_file(os.path.join(FOLDER, name))
    docs = spark.createDataFrame([(100 - i, t, 5) for i, t in enumerate(TEXTS)] + [(None, "no id", 1), (95, TEXTS[5], 5)], "doc_id long, text string, start int")
    folder = new_run_dir(spark, "tokens")
    index = token_records.write_records(docs.repartition(4), folder, path, 2, by_word)
    want = sorted(((d.doc_id, [*whole.encode(d.text or "", add_special_tokens=False).ids, 2]) for d in docs.collect()), key=lambda x: (x[0] is not None, x[0]))
    got = token_records.read_records(index.orderBy(F.rand(1))).collect()  # in any order
    rows = sorted(got, key=lambda r: r.start)
    assert [(r.doc_id, r.ids) for r in rows] == want
    assert [r.start for r in rows] == np.cumsum([0, *(len(ids) for _, ids in want[:-1])]).tolist()
    digests = {r.start: r for r in token_records.record_checksums(index).collect()}
    assert all(digests[r.start].ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and digests[r.start].n_tokens == len(r.ids) for r in rows)

    row = next(r for r in index.collect() if r.doc_id == 97)
    with open(row.file.removeprefix("file:"), "rb") as f:
        f.seek(row.offset)
        head, check = struct.unpack("<QI", f.read(12))
        payload, last = f.read(head), struct.unpack("<I", f.read(4))[0]
    assert (head, check, last) == (row.length, masked(struct.pack("<Q", head)), masked(payload))
    assert token_records.write_records(docs.limit(0), folder + "-none", path, 2, by_word).count() == 0


def test_damage_is_found(spark):
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(20)], "doc_id long, text string")
    index = token_records.write_records(docs, new_run_dir(spark, "tokens"), os.path.join(FOLDER, "word_bpe_49k.json"), 2)
    row = index.where("doc_id = 7").first()
    with open(row.file.removeprefix("file:"), "r+b") as f:  # a deliberately damaged payload
        f.seek(row.offset + 13)
        f.write(b"\xff")
    with pytest.raises(Exception, match="damaged record"):
        token_records.read_records(index).collect()
