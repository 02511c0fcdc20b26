"""A byte-level BPE encoder that remembers the ids of recent words.

Such a tokenizer never joins text across a blank that a visible character
follows, so a text may be cut there and each part encoded alone.  Parts repeat
a lot; only new ones reach the tokenizers library.  New parts in Latin letters,
digits and ASCII signs are split into pieces here, by the tokenizer's own rule, and
only their new pieces are encoded; all other parts go through the library's splitter.

Whole columns are encoded in groups of texts: each different word of a group is split once,
its different pieces reach the library together, and Arrow puts the ids back in order.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

BLANK_RUN = re.compile(r" \s")
BEFORE_WORD = re.compile(r" (?=\S)")

# Latin letters from A to U+024F; the rest of that range are signs.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
SIMPLE = re.compile(rf"[!-~\n {LETTERS}]*")
PIECE = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[0-9]+| ?[^\s0-9{LETTERS}]+|\s+(?!\S)|\s+")
SIMPLE_WORD = rf"\A[!-~\n{LETTERS}]*\z"

#: Stands for the blank before a word while a group of texts is cut; texts that hold it are encoded alone.
CUT = "\x01"
GROUP_BYTES = 16 << 20
PIECES_AT_ONCE = 30_000


def _runs(codes: pa.Array, bounds: np.ndarray) -> pa.Array:
    """The binary values of `codes`, joined from each bound to the next."""
    offsets = np.frombuffer(codes.buffers()[1], np.int32, len(codes) + 1)[bounds]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), codes.buffers()[2]])


def _joined(strings: pa.Array, by: str) -> str:
    return pc.binary_join(pa.ListArray.from_arrays([0, len(strings)], strings), by)[0].as_py()


class _Recent(dict):
    """Values by key, made by `make` when they are new.

    When `room` keys are held they become the old ones, which make way for the next lot;
    a key that is used again moves over, so frequent keys stay.
    """

    def __init__(self, make, room: int):
        self.make, self.room, self.old = make, room, {}

    def __missing__(self, key: str) -> bytes:
        found = self.old.get(key)
        if found is None:
            found = self.make(key)
        if len(self) >= self.room:
            self.old = dict(self)
            self.clear()
        self[key] = found
        return found


class WordCachedEncoder:
    """`encode(text)` equals the library's ids, little-endian and four bytes each.

    `definition` is the content of the tokenizer's JSON file.  No special tokens are added; their
    strings inside a text become special tokens, as is the library's default, unless
    `plain_specials` asks for ordinary text.  Up to twice `room` parts are remembered.
    """

    def __init__(self, definition: str, room: int = 250_000, plain_specials: bool = False):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = plain_specials
        self.special = [] if plain_specials else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.split, self.model = self.tokenizer.pre_tokenizer.pre_tokenize_str, self.tokenizer.model
        rule = json.loads(definition)["pre_tokenizer"]
        self.known_rule = (rule["type"], rule.get("use_regex"), rule.get("add_prefix_space")) == ("ByteLevel", True, False)
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.signs = {c: as_bytes(chr(c))[0][0] for c in range(0x250) if SIMPLE.fullmatch(chr(c))}
        # A tab is in no simple word, so its sign can close each of many pieces.
        self.closing, self.closed_signs = self.model.token_to_id("ĉ"), {**self.signs, ord("\t"): "ĉ"}
        self.closed_pieces = Tokenizer(self.model)
        self.closed_pieces.pre_tokenizer = pre_tokenizers.Split("ĉ", "isolated")
        self.pieces = _Recent(self._piece, room)
        self.first = _Recent(self.part, room // 10)
        self.rest = _Recent(lambda part: self.part(" " + part), room)

    def _ids(self, piece: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(piece)]).tobytes()

    def _piece(self, piece: str) -> bytes:
        return self._ids(piece.translate(self.signs))

    def part(self, part: str) -> bytes:
        """Ids of a part of a text, without remembering it."""
        if self.known_rule and SIMPLE.fullmatch(part):
            return b"".join(map(self.pieces.__getitem__, PIECE.findall(part)))
        return b"".join([self._ids(piece) for piece, _ in self.split(part)])

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if any(s in text for s in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        parts = BEFORE_WORD.split(text) if BLANK_RUN.search(text) or text[-1] == " " else text.split(" ")
        return self.first[parts[0]] + b"".join(map(self.rest.__getitem__, parts[1:]))

    def encode_column(self, column: pa.Array) -> Iterator[bytes]:
        """`encode` of every text of a column, null as empty."""
        ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = before = 0
        while start < len(column):
            end = max(start + 1, int(np.searchsorted(ends, before + GROUP_BYTES, "right")))
            yield from self._group(column.slice(start, end - start).to_pylist())
            start, before = end, ends[end - 1]

    def _group(self, texts: list[str | None]) -> Iterator[bytes]:
        heads, tails = [], []
        for text in texts:
            if not text or CUT in text or any(s in text for s in self.special):
                heads.append(self.encode(text or ""))
                tails.append(None)
                continue
            runs = BLANK_RUN.search(text) or text[-1] == " "
            head, cut, tail = (BEFORE_WORD.sub(CUT, text) if runs else text.replace(" ", CUT)).partition(CUT)
            heads.append(self.first[head])
            tails.append(tail if cut else None)
        found = pc.split_pattern(pa.array(tails, pa.string()), CUT)
        words = found.flatten().dictionary_encode()
        codes = self._words(words.dictionary).take(words.indices)
        return map(bytes.__add__, heads, _runs(codes, found.offsets.to_numpy()).to_pylist())

    def _words(self, words: pa.Array) -> pa.Array:
        """Ids of words that a blank precedes."""
        simple = pc.match_substring_regex(words, SIMPLE_WORD).to_numpy(zero_copy_only=False) & self.known_rule
        others = [self.part(" " + w) for w in words.filter(pa.array(~simple)).to_pylist()]
        if not simple.any():
            return pa.array(others, pa.binary())
        pieces = pa.array(PIECE.findall(" " + _joined(words.filter(pa.array(simple)), " "))).dictionary_encode()
        opens = pc.starts_with(pieces.dictionary, " ").to_numpy(zero_copy_only=False)[pieces.indices.to_numpy()]
        codes = _runs(self._pieces(pieces.dictionary).take(pieces.indices), np.append(np.flatnonzero(opens), len(opens)))
        order = np.where(simple, np.cumsum(simple) - 1, len(codes) + np.cumsum(~simple) - 1)
        return pa.concat_arrays([codes, pa.array(others, pa.binary())]).take(pa.array(order)) if others else codes

    def _pieces(self, pieces: pa.Array) -> pa.Array:
        ids, lengths = [], []
        for start in range(0, len(pieces), PIECES_AT_ONCE):
            closed = (_joined(pieces.slice(start, PIECES_AT_ONCE), "\t") + "\t").translate(self.closed_signs)
            found = np.array(self.closed_pieces.encode_batch_fast([closed])[0].ids, "<u4")
            closing = found == self.closing
            ids.append(found[~closing])
            lengths.append(np.diff(np.flatnonzero(closing), prepend=-1) - 1)
        offsets = np.concatenate([[0], 4 * np.cumsum(np.concatenate(lengths))]).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(pieces), [None, pa.py_buffer(offsets), pa.py_buffer(np.concatenate(ids))])
