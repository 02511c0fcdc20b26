"""Sequences of binary length against the library's ids."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from repolook.llm import binary_packing as bp

TEXTS = [None, "", " ", "a", "\n\n", "<|endoftext|> x", "naïve 中文 😀", "word " * 700, "x y z " * 40, "same", "same"]


@pytest.mark.parametrize("length", [1, 2, 3, 7, 8, 9, 16, 23, 24, 1000])
def test_pieces_are_binary_and_cover_the_document(length):
    found = bp.binary_pieces(length, 8)
    assert [s for s, _ in found] == [sum(n for _, n in found[:i]) for i in range(len(found))]
    assert sum(n for _, n in found) == length and all(n & (n - 1) == 0 and n <= 8 for _, n in found)
    assert len(found) == length // 8 + bin(length % 8).count("1")


def test_sequences_give_back_every_document(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, "clash", 3) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string, length int")
    sequences = bp.cut(docs, path, end_id=1, longest=64)
    rows = sequences.collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    for i, text in enumerate(TEXTS):
        mine = sorted((r["start"], r["ids"]) for r in rows if r["doc_id"] == i)
        ids = np.frombuffer(b"".join(x for _, x in mine), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
        assert {r["doc_tokens"] for r in rows if r["doc_id"] == i} == {len(ids)}
    bp.write_buckets(sequences, f"{scratch}/buckets", batch_tokens=128)
    for batch in spark.read.parquet(f"{scratch}/buckets").collect():
        assert len(batch["ids"]) == 4 * len(batch["keys"]) * batch["length"] <= 4 * 128
    assert spark.read.parquet(f"{scratch}/buckets").selectExpr("sum(size(keys))").first()[0] == len(rows)


def test_longest_must_be_a_power_of_two(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    with pytest.raises(ValueError):
        bp.cut(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 1, longest=48)
