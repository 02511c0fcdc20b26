"""Tokenizer alignment against a plain comparison of byte ranges over whole texts."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from repolook.llm import token_alignment as ta

TEXTS = [None, "", " ", "a", "\n", "  two  blanks  ", "tab\tand\r\nline", "<|endoftext|> </s> <s> <0x41>", "naïve 中文 😀 x",
         "own sign ▁ inside", "a \n  b", "\x00\x1c \x85   z", " lead", "trail ", "it's we'll", "12 345,678", "x" * 3000,
         "᠎  a ﻿ b", "a\n b\t c"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def spans(pieces):
    ends = np.cumsum([len(p) for p in pieces]).tolist()
    return list(zip([0, *ends[:-1]], ends))


def plain(texts):
    """Per text: token numbers, groups text and Counter of linked id pairs, by comparing all byte ranges in order."""
    a, b = Tokenizer.from_file(path("byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    chars = {}
    for i in range(0x250):
        for c, sign in zip(chr(i).encode(), a.pre_tokenizer.pre_tokenize_str(chr(i))[0][0]):
            chars[sign] = c
    out = []
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = []
        for i in ids_a:
            token = a.id_to_token(i)
            for sign in token:
                if sign not in chars:  # a byte that no small code point holds
                    chars[sign] = None
            bytes_a.append([chars[s] for s in token])
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, b.id_to_piece(i)) for i in ids_b)]
        if not text or b"".join(bytes_b) != b" " + text.encode():
            out.append((0, 0, 0, "", Counter()))
            continue
        sa, sb, links, groups = spans(bytes_a), spans(bytes_b), Counter(), []
        assert sa[-1][1] == sb[-1][1]
        first = 0
        for x, (s, e) in zip(ids_a, sa):
            while sb[first][1] <= s:
                first += 1
            j = first
            while j < len(sb) and sb[j][0] < e:
                links[x, ids_b[j]] += 1
                j += 1
        cuts = sorted({e for _, e in sa} & {e for _, e in sb})
        before = 0
        for cut in cuts:
            groups.append(",".join(str(x) for x, (s, _) in zip(ids_a, sa) if before <= s < cut) + "|"
                          + ",".join(str(x) for x, (s, _) in zip(ids_b, sb) if before <= s < cut))
            before = cut
        out.append((len(ids_a), len(ids_b), len(cuts), ";".join(groups), links))
    return out


@pytest.mark.parametrize("most_shared", [1_000_000, 40])
def test_alignment_equals_comparing_byte_ranges(spark, most_shared):
    rng = random.Random(8)
    letters = "abcdeé \n\t.,'1中"
    made = TEXTS + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(120)] + ["to be or not to be"] * 3
    docs = spark.createDataFrame([(None if i == 5 else i // 2, t, 1, "clash") for i, t in enumerate(made)],
                                 "doc_id long, text string, n_a int, row string").repartition(3)
    want = plain(made)
    held = Counter(pair for *_, links in want for pair in links)
    top = {}
    for (a, _), n in held.items():
        top[a] = max(n, top.get(a, 0))
    expected = Counter()
    for i, (n_a, n_b, n_groups, groups, links) in enumerate(want):
        expected[(None if i == 5 else i // 2, n_a, n_b, n_groups, sum(links.values()),
                  sum(n for p, n in links.items() if held[p] == top[p[0]]), sum(n * held[p] for p, n in links.items()), groups)] += 1
    rows = ta.align_documents(docs, path("byte_bpe_50k.json"), path("piece_bpe_32k.model"), most_shared=most_shared)
    found = Counter(tuple(r) for r in rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups").collect())
    assert found == expected


def test_products_equal_dense_ones():
    rng = np.random.default_rng(2)
    a, b = rng.random((7, 9)) < 0.3, rng.random((9, 5)) < 0.4

    def csr(m):
        return ta.Csr(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1])

    rows, columns, n = ta.product(csr(a), csr(b), 5)
    dense = np.zeros((7, 5), int)
    dense[rows, columns] = n
    assert (dense == a.astype(int) @ b.astype(int)).all()
    t = ta.transposed(csr(a), 9)
    assert (t.rows() == np.nonzero(a.T)[0]).all() and (t.columns == np.nonzero(a.T)[1]).all()


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ta.align_documents(docs, path("byte_bpe_50k.json"), path("piece_bpe_32k.model")).collect() == []
