"""Alignment of two tokenizers: which tokens of one cover the bytes of which of the other.

Over the same text, every token of either tokenizer is a row of a sparse token-byte incidence
matrix, kept as CSR arrays.  The row-by-row product of one with the transpose of the other
links tokens that overlap, with the number of bytes they share.  Where a token of both ends at the same
byte, the text is cut into groups; the product of the token-group matrices links all tokens
of a group.

Both tokenizers cut a text at a single blank between visible characters, so it is aligned word
by word, and every task remembers recent words.  The number of documents that hold a pair of ids
linked is summed per task before it is shuffled.  Pairs above a frequency that at most
`SHARED_PAIRS` of them reach are sent to all tasks; links of the others are looked up by a join.

Defined cases: texts that are null or empty, or that a tokenizer does not give back byte by byte (such
as those with its own sign for a blank), have no tokens and no links; documents with equal or null keys are
kept apart; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolook.llm.byte_bpe import WordCachedEncoder
from repolook.llm.common import map_batches, read, shared_from, slices, tokenizer_path, written
from repolook.llm.ngram_filter import merged

SHARED_PAIRS = 1_000_000
REMEMBERED_WORDS = 100_000
PAIRS_AT_ONCE = 1 << 20
BLANKS = re.compile(r"^ | \s| $")
BETWEEN_WORDS = re.compile(r"(?<=[^ ]) (?=\S)")


class Csr(NamedTuple):
    """A sparse 0/1 matrix: row `i` has ones at `columns[starts[i]:starts[i + 1]]`."""

    starts: np.ndarray
    columns: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of every entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def incidence(lengths: np.ndarray) -> Csr:
    """Tokens by bytes: each token holds the bytes after those of the token before it."""
    starts = np.concatenate([[0], np.cumsum(lengths)])
    return Csr(starts, np.arange(starts[-1]))


def transposed(m: Csr, width: int) -> Csr:
    order = np.argsort(m.columns, kind="stable")
    return Csr(np.concatenate([[0], np.cumsum(np.bincount(m.columns, minlength=width))]), m.rows()[order])


def product(a: Csr, b: Csr, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries of `a . b` as rows, columns and values; `b` has `width` columns.

    For every row of `a`, the rows of `b` that its entries name are laid side by side, and equal
    columns are summed.
    """
    first, taken = b.starts[a.columns], np.diff(b.starts)[a.columns]
    before = np.cumsum(taken) - taken
    at = np.arange(taken.sum()) + np.repeat(first - before, taken)
    found, n = np.unique(np.repeat(a.rows(), taken) * width + b.columns[at], return_counts=True)
    return found // width, found % width, n


def groups_of(lengths: np.ndarray, cuts: np.ndarray) -> Csr:
    """Tokens by groups: the group of a token is the number of common ends up to its first byte."""
    starts = np.cumsum(lengths) - lengths
    return Csr(np.arange(len(lengths) + 1), np.searchsorted(cuts, starts, side="right"))


class Word(NamedTuple):
    """A word's tokens and links, or `n_a` -1 if a tokenizer does not give its bytes back."""

    n_a: int
    n_b: int
    n_groups: int
    n_group_links: int
    groups: str
    pairs: bytes


class Aligner:
    """Aligns texts under a byte-level BPE (a) and a SentencePiece model (b), by word."""

    def __init__(self, a_definition: str, b_model: bytes, room: int = REMEMBERED_WORDS):
        self.a = WordCachedEncoder(a_definition, room, plain_specials=True)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        # Each character of a byte-level token stands for one byte.
        vocabulary = self.a.tokenizer.get_vocab(False)
        self.a_length = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.a_length[list(vocabulary.values())] = list(map(len, vocabulary))
        self.b_length = np.array([len(t) for t in self.b_bytes], np.int64)
        self.room, self.recent, self.older = room, {}, {}

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, words: list[str]) -> list[Word]:
        """The alignment of every word, each with a blank before it."""
        a_ids = b"".join(coded := [self.a.part(" " + w) for w in words])
        b_ids = self.b.encode(words, num_threads=1)
        a, b = np.frombuffer(a_ids, "<u4").astype(np.int64), np.fromiter(chain.from_iterable(b_ids), np.int64)
        if b"".join(map(self.b_bytes.__getitem__, b.tolist())) != (" " + " ".join(words)).encode():
            return self._align_some(words, b_ids)
        a_len, b_len = self.a_length[a], self.b_length[b]
        a_bytes, b_bytes = incidence(a_len), incidence(b_len)
        left, right, _ = product(a_bytes, transposed(b_bytes, len(b_bytes.columns)), len(b))
        pairs = (a[left] << 32 | b[right]).tobytes()

        cuts = np.intersect1d(a_bytes.starts[1:], b_bytes.starts[1:], assume_unique=True)
        in_a, in_b = transposed(groups_of(a_len, cuts), len(cuts)), transposed(groups_of(b_len, cuts), len(cuts))
        a_text, b_text = list(map(str, a.tolist())), list(map(str, b.tolist()))
        a_cut, b_cut = in_a.starts.tolist(), in_b.starts.tolist()
        groups = [f"{a_text[s] if t - s == 1 else ','.join(a_text[s:t])}|{b_text[u] if v - u == 1 else ','.join(b_text[u:v])}"
                  for s, t, u, v in zip(a_cut, a_cut[1:], b_cut, b_cut[1:])]
        shared = np.concatenate([[0], np.cumsum(np.diff(in_a.starts) * np.diff(in_b.starts))])

        # Words are whole tokens, groups and links, so their results are consecutive stretches.
        a_end = np.cumsum([len(x) >> 2 for x in coded])
        b_end = np.cumsum([len(x) for x in b_ids])
        g_end = np.searchsorted(cuts, a_bytes.starts[a_end], side="right")
        p_end = np.searchsorted(left, a_end) * 8
        sizes = [np.diff(x, prepend=0).tolist() for x in (a_end, b_end, g_end, shared[g_end])]
        g_end, p_end = g_end.tolist(), p_end.tolist()
        return [Word(*numbers, ";".join(groups[g:h]), pairs[p:q])
                for *numbers, g, h, p, q in zip(*sizes, [0, *g_end], g_end, [0, *p_end], p_end)]

    def _align_some(self, words: list[str], b_ids: list[list[int]]) -> list[Word]:
        """The same where some words are not given back by the second tokenizer."""
        whole = [b"".join(map(self.b_bytes.__getitem__, b)) == b" " + w.encode() for w, b in zip(words, b_ids)]
        good = [w for w, ok in zip(words, whole) if ok]
        found = iter(self.align(good) if good else [])
        return [next(found) if ok else Word(-1, 0, 0, 0, "", b"") for ok in whole]

    def texts(self, column: pa.Array) -> Iterator[list[Word]]:
        """The aligned words of every text; none if the text has no tokens."""
        split = [BETWEEN_WORDS.split(t) if BLANKS.search(t) else t.split(" ") for t in
                 ("" if t is None else t for t in column.to_pylist())]
        if len(self.recent) > self.room:
            self.older, self.recent = self.recent, {}
        new = []
        for word in set(chain.from_iterable(split)).difference(self.recent):
            if word in self.older:
                self.recent[word] = self.older[word]
            else:
                new.append(word)
        for i in range(0, len(new), 20_000):
            self.recent.update(zip(new[i:i + 20_000], self.align(new[i:i + 20_000])))
        for words in split:
            aligned = [] if words == [""] else list(map(self.recent.__getitem__, words))
            yield [] if any(w.n_a < 0 for w in aligned) else aligned


def _aligner(a_path: str, b_path: str):
    """A function that makes an aligner inside a task."""
    with open(a_path, encoding="utf-8") as f:
        a_definition = f.read()
    with open(b_path, "rb") as f:
        b_model = f.read()
    return lambda: Aligner(a_definition, b_model)


def describe(docs: DataFrame, make_aligner) -> DataFrame:
    """Per document of `key` and `text`: its numbers, its `groups`, and its distinct linked ids `a` and `b` with their `times`."""
    ids = pa.list_(pa.int32())
    kinds = pa.schema([("row", pa.int64()), ("key", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                       ("n_group_links", pa.int64()), ("groups", pa.string()), ("a", ids), ("b", ids), ("times", ids)])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = make_aligner(), TaskContext.get().partitionId() << 36
        for batch in slices(batches, 256):
            out = []
            for k, words in zip(batch.column(0).to_pylist(), aligner.texts(batch.column(1))):
                n_a, n_b, n_groups, n_group_links, groups, pairs = zip(*words) if words else ((),) * 6
                pairs, times = np.unique(np.frombuffer(b"".join(pairs), np.int64), return_counts=True)
                out.append((row, k, sum(n_a), sum(n_b), sum(n_groups), sum(n_group_links), ";".join(groups),
                            (pairs >> 32).astype(np.int32), pairs.astype(np.int32), times.astype(np.int32)))
                row += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), kinds)], schema=kinds)

    return map_batches(docs, align, "row long, key long, n_a long, n_b long, n_groups long, n_group_links long, groups string,"
                                    " a array<int>, b array<int>, times array<int>")


def _pairs(batch: pa.RecordBatch) -> np.ndarray:
    a, b = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("a", "b"))
    return a << 32 | b


def linked_documents(described: DataFrame) -> DataFrame:
    """Per pair of linked ids (`a << 32 | b`), `n`: the documents that hold it, and `best`: whether none is higher for its `a`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [([np.zeros(0, np.int64)], np.zeros(0, np.int64))], 0

        def rows() -> Iterator[pa.RecordBatch]:
            [pairs], n = merged(held)
            for i in range(0, len(n), 1 << 16):
                yield pa.RecordBatch.from_arrays([pa.array(pairs[i:i + (1 << 16)]), pa.array(n[i:i + (1 << 16)])], ["pair", "n"])

        for batch in slices(batches):
            pairs = _pairs(batch)
            held.append(([pairs], np.ones(len(pairs), np.int64)))
            size += len(pairs)
            if size > PAIRS_AT_ONCE:
                held, size = [merged(held)], 0
                if len(held[0][1]) > PAIRS_AT_ONCE:
                    yield from rows()
                    held = []
        if held:
            yield from rows()

    counted = written(map_batches(described.select("a", "b"), count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")),
                      "linked-pairs")
    # One row for each id of the first vocabulary.
    top = counted.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("top"))
    return counted.join(F.broadcast(top), F.shiftright("pair", 32) == F.col("a")).select(
        "pair", "n", (F.col("n") == F.col("top")).alias("best"))


def align_documents(docs: DataFrame, a_path: str, b_path: str, key: str = "doc_id", text: str = "text",
                    most_shared: int = SHARED_PAIRS, keep_groups: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """Per document, its tokens, groups and links under the BPE at `a_path` and the SentencePiece model at `b_path`.

    `n_a` and `n_b` tokens form `n_groups` groups.  `n_links` pairs of tokens overlap; `n_group_links` share a
    group.  `n_best` links have the count that is the highest for their first id, and `count_sum` adds up the counts
    of all links.  `groups` lists the ids: `a1,a2|b1;a3|b2,b3`; `keep_groups` may shorten it before it is first written.
    """
    described = describe(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")), _aligner(a_path, b_path))
    described = written(described.withColumn("groups", keep_groups(F.col("groups"))), "aligned")
    known = linked_documents(described)
    least = shared_from(known, most_shared)
    table = known.where(F.col("n") >= least).orderBy("pair").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(
        (table["pair"].to_numpy(), table["n"].to_numpy(), table["best"].to_numpy().astype(np.int64)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = shared.value
        for batch in slices(batches):
            mine, times = _pairs(batch), batch.column("times").flatten().to_numpy().astype(np.int64)
            document = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column("a")).to_numpy())
            at = np.searchsorted(pairs, mine)
            at[at == len(pairs)] = 0
            here = pairs[at] == mine if len(pairs) else np.zeros(len(mine), bool)
            known_times, at = times[here], at[here]
            sums = []
            for weight, rows in ((times, document), (known_times * best[at], document[here]), (known_times * counts[at], document[here])):
                ends = np.searchsorted(rows, np.arange(batch.num_rows + 1))
                sums.append(np.diff(np.concatenate([[0], np.cumsum(weight)])[ends]))
            starts = np.searchsorted(document[~here], np.arange(batch.num_rows + 1)).astype(np.int32)
            others = [pa.ListArray.from_arrays(starts, x[~here]) for x in (mine, times)]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(7)), *map(pa.array, sums), *others],
                                             [*batch.schema.names[:7], "n_links", "n_best", "count_sum", "others", "times"])

    kinds = "row long, key long, n_a long, n_b long, n_groups long, n_group_links long, groups string"
    weighed = written(map_batches(described, weigh, kinds + ", n_links long, n_best long, count_sum long, others array<long>, times array<long>"),
                      "weighed")
    rare = (weighed.select("row", F.explode(F.arrays_zip("others", "times")).alias("o"))
            .select("row", F.col("o.others").alias("pair"), F.col("o.times").alias("times"))
            .join(known.where(F.col("n") < least), "pair").groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                 F.sum(F.col("times") * F.col("n")).alias("more_sum")))
    none = F.lit(0)
    return (weighed.join(rare, "row", "left")
            .withColumn("n_best", F.col("n_best") + F.coalesce("more_best", none))
            .withColumn("count_sum", F.col("count_sum") + F.coalesce("more_sum", none))
            .drop("row", "others", "times", "more_best", "more_sum").withColumnRenamed("key", key))


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents aligned under two public tokenizers, with a digest of their groups."""
    found = align_documents(read(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"),
                            tokenizer_path("piece_bpe_32k.model"), keep_groups=lambda groups: F.sha2(groups, 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.when(F.col("n_a") == 0, "").otherwise(F.col("groups")).alias("groups_sha256"),
                        "n_group_links")
