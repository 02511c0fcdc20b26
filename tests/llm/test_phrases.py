"""Phrases and their filters against plain counting."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from repolook.llm import ngram_filter as nf
from repolook.llm import phrases


@pytest.mark.parametrize("n", [2, 3, 5])
@pytest.mark.parametrize("bits", [3, 17, 22, 31])
def test_filters_give_back_every_ngram_and_count(n, bits):
    rng = np.random.default_rng(n * bits)
    shape = nf.Shape(n, bits)
    ids = rng.integers(1, min(2 ** bits, 40), (n, 3000))
    want, times = np.unique(ids.T, axis=0, return_counts=True)
    numbers, counts = nf.counted(nf.pack(list(ids), shape))
    parts = (numbers[0] >> np.uint64(shape.widths()[0] - 2)).astype(int)
    back = []
    for part in np.unique(parts):
        mine = parts == part
        row = nf.encode([x[mine] for x in numbers], counts[mine] * 200, shape, int(part), 2)
        back += [nf.decode(row, shape, int(part), 2)] * 2
    numbers, counts = nf.merged(back)
    found = nf.unpack(numbers, shape)
    order = np.lexsort(found.T[::-1])
    assert (found[order] == want).all() and (counts[order] == 400 * times).all()


def plain(rows, least, top):
    """Every phrase by definition: all n-grams of all pieces in one counter for each language."""
    grams, totals = {}, Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            ws = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(ws)
            for n in range(1, 6):
                grams.setdefault(lang, Counter()).update(tuple(ws[i:i + n]) for i in range(len(ws) - n + 1))
    out = set()
    for lang, f in grams.items():
        found = []
        good = [p for p, a in f.items() if len(p) > 1 and a >= least]
        inside = {p[i:i + n] for p in good for n in range(2, len(p)) for i in range(len(p) - n + 1) if f[p[i:i + n]] <= f[p]}
        for p in good:
            if p not in inside:
                score, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


@pytest.mark.parametrize("most_shared", [500_000, 6])
def test_phrases_equal_plain_counting(spark, most_shared):
    rng = random.Random(4)
    words = ["The", "the", "cat", "sat", "on", "Naïve", "É", "x-y", "中文", "under", "way", "\xa0"] + [f"w{i}" for i in range(30)]
    fixed = ["new york city", "in spite of the", "one two three four five six", "a a a a a a"]
    rows = [(None, None), ("en", ""), ("en", "word"), (None, "to be or not, to be or not\tto be"), ("und", "to be or\x0bnot to be"), ("de", ". . ,")]
    for _ in range(300):
        text = [rng.choice(fixed if rng.random() < 0.3 else words) + rng.choice(["", "", "", ",", ".", "\n", "\t", " ", "!\r\n"])
                for _ in range(rng.randint(1, 60))]
        rows.append((rng.choice(["en", "en", "fr", None]), " ".join(text)))
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "lang string, text string, n int, word string").repartition(5)
    found = phrases.find_phrases(docs, least=7, top=150, most_shared=most_shared)
    assert {tuple(r) for r in found.collect()} == plain(rows, 7, 150)


def test_nothing_to_find(spark):
    docs = spark.createDataFrame([("en", "one"), (None, None)], "lang string, text string")
    assert phrases.find_phrases(docs).collect() == []
    assert phrases.find_phrases(docs.limit(0)).collect() == []
