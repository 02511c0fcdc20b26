"""Each text operator on small tables made up for the test, with odd rows, against plain Python."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from repolook.llm import (byte_bpe, components, embedding_duplicates, language_id, near_duplicates, packing, piece_lattice,
                          quality_rules, resharding, token_counts, token_files, toxicity)

ODD_TEXTS = [None, "", " ", "a", "\n\n", "  two  blanks  ", "tab\tand\r\nline", "<|endoftext|> </s> <s>", "naïve 中文 😀 ▁x",
             "a \n  b", "word " * 6000, "x" * 5000]
SCHEMA = "doc_id long, text string, key string, size int, shard int"


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(400)]
    rows = ODD_TEXTS + [" ".join(rng.choices(words, k=rng.randint(1, 900))) for _ in range(40)]
    rows += rows[-3:] + [rows[-1] + " changed end"]
    return spark.createDataFrame([(i * 7, t, "clash", 1, 2) for i, t in enumerate(rows)], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(path("byte_bpe_50k.json"))


def test_cached_encoder_equals_the_library(tokenizer):
    with open(path("byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = byte_bpe.WordCachedEncoder(f.read(), room=50)
    rng = random.Random(1)
    parts = [" ", "  ", "\n", "\t", "\x1c", "\xa0", "é", "it's", "12", "!!", "<|endoftext|>", "中", "\x85", "ab"]
    letters = [chr(c) for c in range(0x250)] + [" "] * 60 + ["'s", "'ll", "\n"] * 10
    made = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    made += ["".join(rng.choices(letters, k=rng.randint(0, 12))) for _ in range(5000)]
    for text in made:
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
    made += ["\x01 a", "tab\tb c\td", "ĉ aĉ ĉ", None, *ODD_TEXTS]
    for cut in (made, made[-1:], [None], [""], []):
        for text, ids in zip(cut, encoder.encode_column(pa.array(cut, pa.string())), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_simple_words_of_a_column_reach_the_library_together(tokenizer):
    with open(path("byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = byte_bpe.WordCachedEncoder(f.read())
    encoder.part = encoder.rest.make = None  # the ways that take words one by one
    column = [f"word{i} again, word{i % 7}" for i in range(1000)]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_column(pa.array(column))]
    assert found == [tokenizer.encode(text, add_special_tokens=False).ids for text in column]


def test_special_strings_can_be_plain_text():
    with open(path("byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = byte_bpe.WordCachedEncoder(f.read(), plain_specials=True)
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    text = "a <|endoftext|> b<|endoftext|>"
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_counts_equal_the_library(docs):
    model = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    counted = docs.select("text", token_counts.count_tokens(docs, path("piece_bpe_32k.model")).alias("n"))
    for r in counted.collect():
        assert r["n"] == len(model.encode(r["text"] or "")), repr(r["text"])[:80]


def test_direct_access_codes():
    ids = np.random.default_rng(5).choice([0, 3, 255, 256, 50_000, 70_000, 2**31], 5000).astype(np.uint32)
    levels, bitmaps, ranks = token_files.pack(ids)
    assert (token_files.unpack(levels, bitmaps) == ids).all()
    assert [token_files.token_at(levels, bitmaps, ranks, i) for i in range(5000)] == ids.tolist()


def test_token_files_round_trip(spark, docs, tokenizer, scratch):
    token_files.write_tokens(docs, f"{scratch}/tokens", path("byte_bpe_50k.json"), 2)
    found, start = {r["key"]: r for r in token_files.read_tokens(spark, f"{scratch}/tokens").collect()}, 0
    for r in docs.orderBy("doc_id").collect():
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2]
        row = found[r["doc_id"]]
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_packing_cuts_only_long_documents_and_leaves_no_gaps(docs, tokenizer):
    rows = packing.pack(docs, path("byte_bpe_50k.json"), 2, capacity=64).collect()
    sequences, texts = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        texts.setdefault(r["doc_id"], []).append(np.frombuffer(r["ids"], "<u4").tolist())
    for r in docs.collect():
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2]
        assert sum(texts[r["doc_id"]], []) == ids
        assert all(len(p) == 64 for p in texts[r["doc_id"]][1:])
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.1 * sum(r["length"] for r in rows) / 64 + 1


def test_open_bins_close_the_fullest():
    bins = packing.OpenBins(10, most=2)
    assert [bins.place(n) for n in (9, 6, 7)] == [(0, 0), (1, 0), (2, 0)]
    assert bins.place(1) == (2, 7)  # the sequence with one free place was closed


def brute_components(texts):
    sets = {}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[k]] == root[k] for k in root):
            break
    return {k: (len(sets[k]), root[k]) for k in sets}


def test_near_duplicates_equal_brute_force(spark, docs):
    rng = random.Random(9)
    base, rows = [f"w{i}" for i in range(150)], {r["doc_id"]: r["text"] for r in docs.collect()}
    for i in range(40):  # a family of copies with growing numbers of changed words
        words = list(base)
        for at in rng.sample(range(150), i // 8):
            words[at] = f"new{i}x{at}"
        rows[10_000 + i] = " ".join(words).upper() if i % 2 else " ".join(words)
    rows |= {20_000: "one two three four", 20_001: "ONE two three  four", 20_002: "one two three"}
    rows |= {20_003: "a b c d e f g h", 20_004: "a b c d e f g h i"}
    df = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(df).collect()}
    assert found == brute_components(rows)


def test_signatures_meet_at_the_limit():
    rng = np.random.default_rng(2)
    for size in (4, 9, 40, 300, 5000):
        for _ in range(40):
            a = rng.integers(0, 2**63, size, dtype=np.uint64)
            b = a[:-(size // 5)] if size >= 5 else np.append(a, np.uint64(1))
            assert np.intersect1d(near_duplicates.signatures(np.unique(a)), near_duplicates.signatures(np.unique(b))).size


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 200), (200, 100), (300, 300)]
    found = {r["node"]: r["component"] for r in
             components.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 200: 100}


def test_vectors_are_linked_as_by_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    vectors = [(centres[i % 30] + rng.normal(size=16) * 0.2 * (i % 3)).tolist() for i in range(300)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    rows += [(900, vectors[0], 0), (901, None, 0), (902, [0.0] * 16, 0), (903, [None] + [1.0] * 15, 1), (904, [float("nan")] * 16, 1),
             (905, vectors[0], None)]
    found = embedding_duplicates.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert len(found) == len(rows)
    usable = [(i, np.array(v) / np.linalg.norm(v), x) for i, v, x in rows if i <= 900]
    expected = {i: sum(x == y and i != j and v @ w >= 0.93 for j, w, y in usable) for i, v, x in usable}
    got = {r["vec_id"]: r["n_links"] for r in found}
    assert all(got[i] <= n for i, n in expected.items())
    assert sum(got.values()) >= 0.9 * sum(expected.values()) > 100
    assert all(got[i] == 0 for i in range(901, 906))


def test_widely_spread_vectors_meet_in_a_cell(spark):
    rng = np.random.default_rng(11)
    one, aside = rng.normal(size=(2, 3000, 24))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    two = 0.94 * one + np.sqrt(1 - 0.94 ** 2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    rows = [(i, v, 0) for i, v in enumerate(np.concatenate([one, two]).tolist())]
    found = embedding_duplicates.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    links = [r["n_links"] for r in found]
    assert max(links) == 1 and sum(links) >= 0.985 * len(rows)


@pytest.mark.parametrize("cells, sample", [(1, 20_000), (64, 0)])
def test_vectors_with_a_single_cell_are_linked(spark, monkeypatch, cells, sample):
    monkeypatch.setattr(embedding_duplicates, "SAMPLE", sample)  # 0: no vector of this length is sampled
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0), (3, [0.0, 1.0], 0), (4, [0.1, 1.0], 0), (5, [-1.0, 0.0], 0)]
    found = embedding_duplicates.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), cells=cells).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (0, 5)}


def test_quality_counts(spark, docs):
    rows = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    rows |= {9001: "a b c a b c a b", 9002: "x\nx\n\n \nx y\nx", 9003: "#a $$ <b>"}
    df = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    for r in quality_rules.with_counts(df).collect():
        text = rows[r["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen, repeated = {}, set()
        for i, w in enumerate(windows):
            seen.setdefault(w, []).append(i)
        for places in seen.values():
            if len(places) > 1:
                repeated |= {p + k for p in places for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert [r[c] for c in quality_rules.COUNTS] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


def test_binomial_tail_is_exact():
    assert quality_rules.binomial_tail(0, 100, 0.01) == pytest.approx(0.99 ** 100)
    assert quality_rules.binomial_tail(1, 2, 0.5) == pytest.approx(0.75)
    assert quality_rules.binomial_tail(0, 0, 0.5) == 1.0


def test_cutoffs_need_proof(spark):
    many = [(i, " ".join(f"w{i}x{j}" for j in range(60)), "en") for i in range(1500)]
    few = [(5000 + i, t, "fr") for i, (_, t, _) in enumerate(many[:20])]
    junk = [(8000 + i, " ".join(f"w{i}x{j}$$$$" for j in range(60)), lang) for i, lang in enumerate(["en", "fr", None])]
    docs = spark.createDataFrame(many + few + junk, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i, _, _ in many + few], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge(docs, labels).collect()}
    assert [kept[8000], kept[8001], kept[8002]] == [False, True, True]
    assert all(kept[i] for i, _, _ in many + few)


def test_languages_of_new_texts(spark):
    # Two made-up languages with their own syllables.
    rng = random.Random(6)
    def say(syllables, n): return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))
    one, two = ["ka", "lo", "mi", "tu"], ["zer", "ghi", "pox", "vun"]
    rows = [(i, say(one if i % 2 else two, 40), "aa" if i % 2 else "bb") for i in range(200)]
    model = language_id.fit(spark.createDataFrame([*rows, (999, None, "aa"), (998, "x", None)], "doc_id long, text string, lang string"))
    predict = language_id.Predictor(model)
    assert [predict(say(one, 5))[0] for _ in range(20)] == ["aa"] * 20
    assert [predict(say(two, 5))[0] for _ in range(20)] == ["bb"] * 20
    assert predict(None) == predict("") == predict("12 !? \n") == (language_id.UNKNOWN, 0.0)


def test_language_without_examples(spark):
    model = language_id.fit(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert language_id.Predictor(model)("word") == (language_id.UNKNOWN, 0.0)


def test_toxic_words_are_found_in_long_texts(spark):
    # Made-up vocabulary; "grobl..." stands for insults with changing ends.
    rng = random.Random(8)
    plain = ["".join(rng.choices("aeioutnsrl", k=6)) for _ in range(300)]
    def text(toxic):
        words = rng.choices(plain, k=200)
        for at in rng.sample(range(200), 4 if toxic else 0):
            words[at] = "grobl" + rng.choice("aeiou") + rng.choice("tnsrl")
        return " ".join(words)
    rows = [(i, text(i % 4 == 0)) for i in range(600)] + [(700, None), (701, "")]
    labels = [(i, int(i % 4 == 0)) for i in range(600)] + [(700, 1), (701, None)]
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    judge = toxicity.Judge(model)
    assert (judge.scores([text(True) for _ in range(30)]) >= 0.5).mean() > 0.9
    assert (judge.scores([text(False) for _ in range(30)] + ["", "12 !"]) < 0.5).mean() > 0.9


def test_toxic_expressions_count_in_all_labelled_documents(spark):
    # Made-up vocabulary; each stem stands for an insult that few of the documents have.
    rng = random.Random(12)
    plain = ["".join(rng.choices("aeioutnsrl", k=6)) for _ in range(300)]
    stems = ["".join(rng.choices("bcdfghkmpvwz", k=7)) for _ in range(25)]
    def text(i, toxic): return " ".join(rng.choices(plain, k=60) + [stems[i % 25]] * toxic)
    rows = [(i, text(i // 2, i % 2)) for i in range(2000)]
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string"),
                         spark.createDataFrame([(i, i % 2) for i in range(2000)], "doc_id long, toxic int"), most_labels=100)
    scores = toxicity.Judge(model).scores([text(i, 1) for i in range(25)] + [text(i, 0) for i in range(25)])
    assert (scores[:25] >= 0.5).all() and (scores[25:] < 0.5).all()


def test_toxicity_without_examples(spark):
    model = toxicity.fit(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.Judge(model).scores(["a", ""]).tolist() == [0.0, 0.0]


def test_pieces_equal_the_library_and_decode_to_the_text(spark, docs):
    model = path("piece_bpe_32k.model")
    rng = random.Random(8)
    rare = " ".join("".join(rng.choices("etaoinshr▁é中\n.", k=rng.randint(1, 70))) for _ in range(2000))
    docs = docs.unionByName(spark.createDataFrame([(-1, rare, "", 0, 0)], SCHEMA))
    encoded = piece_lattice.encode(docs, model).withColumn("text_again", piece_lattice.decode(model))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = encoded.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        assert r["ids"] == library.encode(texts[r["doc_id"]])
        assert r["text_again"] == texts[r["doc_id"]].replace("▁", " ")


def test_words_are_cut_where_no_piece_runs_on(spark):
    """Words that differ in their punctuation only share the parts whose lattices are built."""
    pieces = piece_lattice.Pieces(open(path("piece_bpe_32k.model"), "rb").read())
    marked = [f"▁{word}{end}" for word in ("reading", "writes", "naïve", "中文") for end in ("", ",", ".\n", "!?", "...", "▁")]
    parts, counts = pieces.parts(marked)
    assert len(counts) == len(marked) and "".join(parts) == "".join(marked)
    ends = np.cumsum(counts)
    assert ["".join(parts[e - n:e]) for e, n in zip(ends, counts)] == marked
    assert {"▁reading", "▁writes", "\n"} <= set(parts) and len(set(parts)) < len(marked)
    assert pieces.parts([])[0] == []
    # Each part comes back once, with its own edges, also when it has none.
    rows = piece_lattice.lattices(spark.createDataFrame([(1, parts), (2, []), (3, ["中", "▁"])], "row long, parts array<string>"), pieces).collect()
    assert sorted(r["parts"] for r in rows) == sorted([parts, [], ["中", "▁"]])
    assert all(bool(r["edges"]) == (len(r["parts"]) > 2) for r in rows)


def test_models_without_merge_ranks_are_refused():
    class Likelihoods(sentencepiece.SentencePieceProcessor):
        def get_score(self, piece):
            return -piece / 7

    pieces = piece_lattice.Pieces(open(path("piece_bpe_32k.model"), "rb").read())
    assert len(pieces.ranked()) > 1000
    pieces.library = Likelihoods(model_file=path("piece_bpe_32k.model"))
    with pytest.raises(ValueError):
        pieces.ranked()


def test_flow_moves_the_least():
    flow = resharding.minimum_cost_flow([10, 0, 5], [5, 5, 5], lambda i, j: int(i != j))
    assert flow == {(0, 0): 5, (0, 1): 5, (2, 2): 5}


def test_shards_are_equal_and_gapless(spark, docs, scratch):
    from pyspark.sql import functions as F
    changed = resharding.reshard(docs, F.pmod("doc_id", F.lit(3)), 3, 5, f"{scratch}/shards")
    rows = resharding.read_shards(spark, f"{scratch}/shards", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("crc")).collect()
    assert {r["key"]: r["crc"] for r in rows} == {r["doc_id"]: zlib.crc32((r["text"] or "").encode()) for r in docs.collect()}
    for shard in {r["shard"] for r in rows}:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    assert changed == [0, 1, 2, 3, 4]


def test_empty_tables(spark, scratch):
    from pyspark.sql import functions as F
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert packing.pack(none, path("byte_bpe_50k.json"), 2).count() == 0
    assert quality_rules.judge(none, spark.createDataFrame([], "doc_id long, quality int")).count() == 0
    token_files.write_tokens(none, f"{scratch}/tokens", path("byte_bpe_50k.json"), 2)
    assert token_files.read_tokens(spark, f"{scratch}/tokens").count() == 0
    resharding.reshard(none, F.lit(0), 1, 2, f"{scratch}/shards")
    assert resharding.read_shards(spark, f"{scratch}/shards").count() == 0
    assert none.select(token_counts.count_tokens(none, path("piece_bpe_32k.model"))).count() == 0
    assert piece_lattice.encode(none, path("piece_bpe_32k.model")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert embedding_duplicates.near_duplicate_vectors(vectors).count() == 0


def test_near_duplicates_in_families_with_outliers(spark):
    """Made-up families whose members are often just too far apart, against all pairs."""
    rng = random.Random(5)
    vocabulary, texts = [f"w{i}" for i in range(3000)], []
    for _ in range(3):
        family = [rng.choices(vocabulary, k=250)]
        for _ in range(80):
            member = list(rng.choice(family[-20:] + family[:1] * 20))
            for _ in range(rng.randint(1, 9)):
                member[rng.randrange(250)] = rng.choice(vocabulary)
            family.append(member)
        texts += family
    sets = [{tuple(t[i:i + 5]) for i in range(246)} for t in texts]
    component = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and component[i] != component[j]:
                least, other = sorted((component[i], component[j]))
                component = [least if c == other else c for c in component]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()} == dict(enumerate(component))
