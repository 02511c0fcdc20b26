"""SentencePiece encoding and decoding as joins: a lattice of pieces per word.

Pieces never run over the start of a run of blanks, so texts are cut there into words.  Nor do
they run over two neighbouring characters that no piece holds side by side, so words are cut
there into parts, which recur far more often than whole words.
A part's substrings are joined to the piece table by their first characters; the pieces that
the part goes on with are the edges of its lattice, grouped by part.  A fold over the edges finds the path.

The given models are trained by merges: a piece's score is the rank of its merge, and the
library always joins the best-ranked neighbours first.  The fold therefore takes the edges by
rank, then from left to right, and takes up each edge whose ends are still cuts between
pieces; the cuts inside it vanish.  What remains is the library's own segmentation.
Characters without a piece become byte pieces.

A bounded table of frequent words and parts is encoded first and sent to every task.  A document
then moves once, as the ids of what the table holds and the text of its rare parts, whose lattices
are built, folded and put back where the document has arrived.

Defined cases: null and empty texts have no pieces and decode to the empty text; documents
with equal keys stay apart; a text's own "▁" is decoded as a blank, as the library does; words
over 60 characters do not fit the fold's state of one long and are encoded by the library.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolook.llm.common import map_batches, read, slices, texts, tokenizer_path
from repolook.llm.token_counts import count_words, words

BLANK = "▁"
LONGEST_WORD = 60
#: Substrings up to this length are joined to the pieces that begin with them; longer pieces are told apart in the join.
HEAD = 4
FREQUENT = 300_000
LEADERS_PER_TASK = 100_000
WORDS_AT_ONCE = 50_000
PARTS_AT_ONCE = 500
#: Lattices take some fifty times the room of their parts, so a task gets this part of an input partition.
PARTS_PER_INPUT = 8
RARE = 0xFFFFFFFF


class Pieces:
    """The pieces of a model, and the ids of a word that has been cut into them."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        m, ids = self.library, range(self.library.get_piece_size())
        self.ids = {m.id_to_piece(i): i for i in ids
                    if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i) or m.is_unused(i))}
        self.first_byte = next(i for i in ids if m.is_byte(i))
        pairs = {pair for piece in self.ids for pair in pairwise(piece)}
        found = sorted({c for pair in pairs for c in pair})
        #: Characters by number, 0 for those without neighbours, and which numbers stand side by side in a piece.
        self.numbers = np.zeros(0x110000, np.uint16)
        self.numbers[[ord(c) for c in found]] = np.arange(1, len(found) + 1)
        self.neighbours = np.zeros((len(found) + 1, len(found) + 1), bool)
        for pair in pairs:
            self.neighbours[tuple(self.numbers[[ord(c) for c in pair]])] = True

    def parts(self, marked: list[str]) -> tuple[list[str], np.ndarray]:
        """The parts of all words in order, and how many each word has."""
        text = "".join(marked)
        numbers = self.numbers[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        cut = np.ones(len(text) + 1, bool)
        cut[1:-1] = ~self.neighbours[numbers[:-1], numbers[1:]]
        starts = np.cumsum([0, *map(len, marked)])
        cut[starts] = True
        places = np.flatnonzero(cut)
        return [text[a:b] for a, b in pairwise(places.tolist())], np.diff(np.searchsorted(places, starts))

    def ranked(self) -> list[tuple[str, int]]:
        """Pieces of two or more characters, with their place in the order of merges.

        Only models trained by merges have ranks, which are whole numbers; others are refused.
        """
        if any(self.library.get_score(i) % 1 for i in self.ids.values()):
            raise ValueError("the model's scores are not ranks of merges")
        best_first = sorted(self.ids.items(), key=lambda p: (-self.library.get_score(p[1]), p[1]))
        return [(piece, rank) for rank, (piece, _) in enumerate(best_first) if len(piece) > 1]

    def of(self, word: str, cuts: int) -> list[int]:
        """Ids of the pieces between the cuts, given as the set bits of a number."""
        found, start = [], 0
        for end in range(1, len(word) + 1):
            if cuts >> end & 1:
                piece = word[start:end]
                if (known := self.ids.get(piece)) is not None:
                    found.append(known)
                else:
                    found.extend(self.first_byte + b for b in piece.encode())
                start = end
        return found


@lru_cache(maxsize=1)
def pieces_of(model: bytes) -> Pieces:
    """The pieces of a model, read once in each process."""
    return Pieces(model)


def lattices(placed: DataFrame, pieces: Pieces) -> DataFrame:
    """Every row of `placed`, which is told apart by `row`, with the `edges` of the lattices of its `parts`.

    An edge is one number: the part's place, the rank of the piece, and where it starts and ends.
    A table that is partitioned by `row` is not shuffled again.
    """
    ranked, kept = pieces.ranked(), [c for c in placed.columns if c != "row"]
    longest = max(len(p) for p, _ in ranked)
    table = placed.sparkSession.createDataFrame([(p[:HEAD], p, rank) for p, rank in ranked], "head string, piece string, rank long")
    # Place -1 stands for the row itself, so that its other columns move once and none is lost.
    parts = (placed.select("*", F.explode(F.expr("sequence(-1, size(parts) - 1)")).alias("at"))
             .select("row", "at", F.get("parts", "at").alias("part"), F.when(F.col("at") < 0, F.struct(*kept)).alias("whole")))
    spans = (parts.select("*", F.explode(F.expr("sequence(0, greatest(length(part) - 2, 0))")).alias("start"))
             .select("row", "at", "whole", "start", F.expr(f"substring(part, start + 1, {longest})").alias("rest"), F.explode(F.expr(
                 f"sequence(2, if(part is null, 2, greatest(2, least({HEAD}, length(part) - start))))")).alias("size"))
             .withColumn("first", F.expr("substring(rest, 1, size)")))
    # The piece table is bounded by the model's vocabulary.
    fits = (F.col("first") == F.col("head")) & F.col("rest").startswith(F.col("piece"))
    edges = spans.join(F.broadcast(table), fits, "left").where("rank is not null or at < 0").select("row", "whole", F.expr(
        "shiftleft(cast(at as long), 32) + shiftleft(rank, 12) + start * 64 + start + char_length(piece)").alias("edge"))
    # A list of one, as `first` would copy the whole row again for every edge.
    grouped = (edges.groupBy("row").agg(F.collect_list("whole").alias("whole"), F.collect_list("edge").alias("edges"))
               .withColumn("whole", F.get("whole", F.lit(0))))
    return grouped.select("whole.*", "edges")


def fold_edges(parts: pa.ListArray, edges: pa.ListArray) -> list[int]:
    """Where each part is cut, as the set bits of a number: all parts take their best edges first, then their next ones."""
    counts = parts.value_lengths().to_numpy()
    before = np.repeat(np.cumsum(counts) - counts, edges.value_lengths().to_numpy())
    found = np.sort(edges.flatten().to_numpy() + (before.astype(np.int64) << 32))
    part, start, end = found >> 32, found >> 6 & 63, found & 63
    turn = np.arange(len(part)) - np.searchsorted(part, part)
    cuts = np.full(counts.sum(), -1, np.int64)
    for now in np.split(np.argsort(turn, kind="stable"), np.cumsum(np.bincount(turn))[:-1]):
        held, a, b = cuts[part[now]], start[now], end[now]
        inside = (np.int64(1) << b) - (np.int64(2) << a)
        cuts[part[now]] = np.where(held >> a & held >> b & 1, held & ~inside, held)
    return cuts.tolist()


def _marked(word: str) -> str:
    return BLANK + word.replace(" ", BLANK)


def frequent_parts(docs: DataFrame, model: bytes, text: str) -> tuple[list[str], list[str]]:
    """A bounded number of words that occur often, and of parts that many different words have."""
    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, counts, held = pieces_of(model), count_words(batches, LEADERS_PER_TASK), Counter()
        different = iter([w for w in counts if len(w) < LONGEST_WORD])
        while some := list(islice(different, WORDS_AT_ONCE)):
            held.update(pieces.parts(list(map(_marked, some)))[0])
        for whole, counted in ((True, counts), (False, held)):
            top = [(w, n) for w, n in counted.most_common(LEADERS_PER_TASK) if n > 1 and len(w) < LONGEST_WORD]
            yield pa.RecordBatch.from_arrays([pa.array([whole] * len(top), pa.bool_()), pa.array([w for w, _ in top], pa.string()),
                                              pa.array([n for _, n in top], pa.int64())], names=["whole", "word", "n"])

    leaders = map_batches(docs.select(text), lead, "whole boolean, word string, n long").groupBy("whole", "word").agg(F.sum("n").alias("n"))
    # One partition, so that the leaders of all others meet in a task and not in the driver.
    top = leaders.orderBy(F.desc("n"), "word", "whole").limit(FREQUENT).coalesce(1).collect()
    return [r["word"] for r in top if r["whole"]], [r["word"] for r in top if not r["whole"]]


def encode_frequent(docs: DataFrame, pieces: Pieces, model: bytes, text: str) -> tuple[dict[str, bytes], dict[str, bytes]]:
    """Ids of frequent words and of frequent parts, as unsigned 32-bit numbers."""
    spark = docs.sparkSession
    often, shared = frequent_parts(docs, model, text)
    parts, counts = pieces.parts(list(map(_marked, often)))
    different = iter({*parts, *shared})
    table = spark.createDataFrame(enumerate(iter(lambda: list(islice(different, PARTS_AT_ONCE)), [])), "row long, parts array<string>")
    table = table.repartition(4 * spark.sparkContext.defaultParallelism, "row")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0).flatten(), pa.array(fold_edges(*batch.columns), pa.int64())],
                                             names=["part", "cuts"])

    known = {r["part"]: array("I", pieces.of(r["part"], r["cuts"])).tobytes()
             for r in map_batches(lattices(table, pieces), cut, "part string, cuts long").toLocalIterator()}
    ids = map(known.__getitem__, parts)
    return {w: b"".join(islice(ids, n)) for w, n in zip(often, counts.tolist())}, known


def encode(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`(key, ids)` for every document; the key may be of any type and is handed through."""
    spark = docs.sparkSession
    with open(model_path, "rb") as f:
        model = f.read()
    pieces = pieces_of(model)
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    shared = spark.sparkContext.broadcast(encode_frequent(docs, pieces, model, "text"))
    shared_model = spark.sparkContext.broadcast(model)
    key_type = docs.schema["key"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per document, the ids known so far and its rare parts."""
        (frequent, shared_parts), row = shared.value, TaskContext.get().partitionId() << 33
        pieces, rare, codec = pieces_of(shared_model.value), array("I", [RARE]).tobytes(), pa.Codec("zstd", 1)
        for batch in slices(batches):
            documents, left, owners = [], [], []
            for i, t in enumerate(texts(batch.column(1))):
                found = words(t)
                ids = list(map(frequent.get, found))
                for at in [at for at, known_ids in enumerate(ids) if known_ids is None]:
                    if len(found[at]) >= LONGEST_WORD:
                        ids[at] = array("I", pieces.library.encode(found[at])).tobytes()
                    else:
                        left.append(_marked(found[at]))
                        owners.append(i)
                documents.append(ids)
            parts, counts = pieces.parts(left)
            part_ids = list(map(shared_parts.get, parts))
            unknown = [at for at, known_ids in enumerate(part_ids) if known_ids is None]
            for at in unknown:
                part_ids[at] = rare
            in_order = iter(part_ids)
            cut = (b"".join(islice(in_order, n)) for n in counts.tolist())
            known = [b"".join([next(cut) if w is None else w for w in ids]) for ids in documents]
            ends = np.searchsorted(np.repeat(np.array(owners, np.int64), counts)[unknown], np.arange(len(known) + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(known))), batch.column(0), pa.array(map(len, known), pa.int64()),
                 pa.array([codec.compress(k, asbytes=True) for k in known], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array([parts[at] for at in unknown], pa.string()))],
                names=["row", "key", "size", "known", "parts"])
            row += len(known)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Put the ids of the rare parts into their places."""
        pieces, codec = pieces_of(shared_model.value), pa.Codec("zstd")
        for batch in slices(batches, 128):
            keys, sizes, known, parts, edges = batch.columns
            rare, found = zip(parts.flatten().to_pylist(), fold_edges(parts, edges)), []
            for size, packed, count in zip(sizes.to_pylist(), known.to_pylist(), parts.value_lengths().to_pylist()):
                ids = np.frombuffer(codec.decompress(packed, size), np.uint32)
                if count:
                    whole, start = [], 0
                    for end, (part, cuts) in zip(np.flatnonzero(ids == RARE).tolist(), islice(rare, count)):
                        whole += [ids[start:end], np.array(pieces.of(part, cuts), np.uint32)]
                        start = end + 1
                    ids = np.concatenate([*whole, ids[start:]])
                found.append(ids.astype(np.int32))
            yield pa.RecordBatch.from_arrays([keys, pa.array(found, pa.list_(pa.int32()))], names=["key", "ids"])

    parts = PARTS_PER_INPUT * max(1, docs.rdd.getNumPartitions())
    placed = map_batches(docs, place, f"row long, key {key_type}, size long, known binary, parts array<string>").repartition(parts, "row")
    return map_batches(lattices(placed, pieces), fill, f"key {key_type}, ids array<int>").withColumnRenamed("key", key)


def decode(model_path: str, ids: str = "ids") -> Column:
    """The text of a column of ids."""
    with open(model_path, "rb") as f:
        m = sentencepiece.SentencePieceProcessor(model_proto=f.read())
    first_byte = next(i for i in range(m.get_piece_size()) if m.is_byte(i))
    content = [f"{i - first_byte:02X}" if m.is_byte(i) else "" if m.is_control(i) else
               m.id_to_piece(i).replace(BLANK, " ").encode().hex().upper() for i in range(m.get_piece_size())]
    known = F.split(F.lit(",".join(content)), ",")  # a constant, computed once
    joined = F.array_join(F.transform(ids, lambda i: F.get(known, i)), "")
    return F.substring(F.decode(F.unhex(joined), "UTF-8"), 2, 2**31 - 1)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of pieces, a checksum of its ids, and whether decoding gives its text back."""
    docs, model = read(spark, tables_dir, "documents"), tokenizer_path("piece_bpe_32k.model")
    checksum = F.crc32(F.encode(F.replace(F.coalesce("text", F.lit("")), F.lit(BLANK), F.lit(" ")), "UTF-8"))
    encoded = encode(docs.select(F.struct("doc_id", checksum.alias("original")).alias("key"), "text"), model, "key")
    return encoded.select(
        "key.doc_id", F.size("ids").cast("long").alias("n_pieces"), F.xxhash64("ids").alias("ids_hash"),
        (F.crc32(F.encode(decode(model), "UTF-8")) == F.col("key.original")).alias("round_trip"))
