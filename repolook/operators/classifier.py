"""The trained name lookup: a classifier from an encoded name to one class per catalog row,
plus its deterministic counterparts (exact key match, nearest name by edit distance).

Names are lower-cased and encoded as 20 characters of 7 signed bits
(`repolook.functions.encode`).  The model is MLlib's multilayer perceptron,
trained on the catalog and saved; lookups load it and score requests in the
executors, many at a time as matrix products.  The catalog is bounded by the model's class count, so joining
answers to it is a broadcast of known size.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolook.functions import encode
from repolook.session import ship_package

INPUTS = encode.WIDTH * encode.BITS_PER_CHAR
DEFAULT_HIDDEN = 128
DEFAULT_ITERATIONS = 100
DEFAULT_SEED = 7
MAX_CLASSES = 1000
#: Scores of this many rows, one per class, are held at a time.
ROWS_AT_ONCE = 1024
#: Texts that are compared with all keys in one go.
TEXTS_AT_ONCE = 128


def with_bits(df: DataFrame, text_col: str, out: str = "features") -> DataFrame:
    return df.withColumn(out, array_to_vector(encode.bits(F.lower(F.col(text_col)))))


def fit_lookup_classifier(catalog: DataFrame, hidden: int = DEFAULT_HIDDEN,
                          max_iter: int = DEFAULT_ITERATIONS, seed: int = DEFAULT_SEED,
                          max_classes: int = MAX_CLASSES) -> MultilayerPerceptronClassificationModel:
    """Train on (class_id, key): one output per catalog row.  Refuses more than `max_classes` rows."""
    n = catalog.count()
    if n > max_classes:
        raise ValueError(f"catalog of {n} rows exceeds the model size of {max_classes} classes")
    if n == 0:
        raise ValueError("empty catalog")
    n_out = int(catalog.agg(F.max("class_id")).first()[0]) + 1
    train = (with_bits(catalog.select("class_id", "key"), "key")
             .select("features", F.col("class_id").cast("double").alias("label")))
    mlp = MultilayerPerceptronClassifier(layers=[INPUTS, hidden, n_out], maxIter=max_iter,
                                         seed=seed, blockSize=128, solver="l-bfgs")
    return mlp.fit(train)


def save_model(spark, model: MultilayerPerceptronClassificationModel, path: str, seed: int) -> None:
    """Save the model, and beside it its seed and layer sizes."""
    model.write().overwrite().save(path)
    meta = json.dumps({"seed": seed, "layers": [int(v) for v in model.getLayers()]})
    spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("overwrite").text(path + ".meta")


def load_model(path: str) -> MultilayerPerceptronClassificationModel:
    return MultilayerPerceptronClassificationModel.load(path)


def _layers(model: MultilayerPerceptronClassificationModel) -> list[tuple[np.ndarray, np.ndarray]]:
    """The weights (inputs x outputs) and biases of every layer."""
    sizes, flat, layers, at = model.getLayers(), model.weights.toArray(), [], 0
    for n_in, n_out in zip(sizes, sizes[1:]):
        end = at + n_in * n_out
        layers.append((flat[at:end].reshape(n_in, n_out), flat[end:end + n_out]))
        at = end + n_out
    return layers


def _top_classes(x: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Each row's class of highest probability, the lowest on a tie, and that probability."""
    for w, b in layers[:-1]:
        x = 1 / (1 + np.exp(-(x @ w + b)))
    z = x @ layers[-1][0] + layers[-1][1]
    best = z.argmax(axis=1)
    z -= z[np.arange(len(z)), best][:, None]
    return best, 1 / np.exp(z, out=z).sum(axis=1)


def predict(model: MultilayerPerceptronClassificationModel, df: DataFrame, text_col: str) -> DataFrame:
    """Add class_id (highest score, lowest class on a tie) and score (that class's value)."""
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(_layers(model))

    @F.pandas_udf("struct<class_id:int,score:double>")
    def answer(forms: pd.Series) -> pd.DataFrame:
        classes, scores = np.zeros(len(forms), np.int32), np.zeros(len(forms))
        for at in range(0, len(forms), ROWS_AT_ONCE):
            cut = slice(at, at + ROWS_AT_ONCE)
            classes[cut], scores[cut] = _top_classes(encode.bits_of_forms(forms[cut]), shared.value)
        return pd.DataFrame({"class_id": classes, "score": scores})

    # A missing text is read as characters that are all beyond ASCII.
    form = F.coalesce(encode.encoded_form(F.lower(F.col(text_col))), F.lit("\x7f" * encode.WIDTH))
    return (df.withColumn("_answer", answer(form)).withColumn("class_id", F.col("_answer.class_id"))
            .withColumn("score", F.col("_answer.score")).drop("_answer"))


def spread(df: DataFrame, key: str = "msg_id") -> DataFrame:
    """Hash-spread rows over at least twice the cluster's cores before CPU-bound work.

    Adaptive execution sizes partitions by bytes, which packs a modest number of
    short rows into a few tasks; scoring them is compute, not I/O, so it should
    use every core.  Only the few columns the scoring needs are shuffled.
    """
    spark = df.sparkSession
    parts = max(2 * spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(parts, key) if key in df.columns else df


def lookup(model, requests: DataFrame, catalog: DataFrame, text_col: str = "text") -> DataFrame:
    """Answer every request with the predicted catalog row; there is no 'no match'."""
    answers = predict(model, spread(requests), text_col)
    cat = F.broadcast(catalog.select("class_id", "name", "description", "url"))
    return answers.join(cat, "class_id", "left")


def catalog_forms(catalog: DataFrame) -> DataFrame:
    """Each encoded key form with its class count and smallest class, and that class's row."""
    return (catalog.groupBy(encode.encoded_form(F.col("key")).alias("form"))
            .agg(F.count(F.lit(1)).alias("n_candidates"),
                 F.min_by(F.struct("class_id", "name", "description", "url"), F.col("class_id")).alias("c"))
            .select("form", "n_candidates", "c.class_id", "c.name", "c.description", "c.url"))


def exact_match(requests: DataFrame, catalog: DataFrame, text_col: str = "text") -> DataFrame:
    """Match each request's encoded form (lower case, 20 characters, not trimmed) to catalog keys.

    Adds n_candidates (0 when none), class_id (the smallest match) and that
    class's name, description and url.  The catalog side is sized at run time
    by adaptive execution: broadcast when small, shuffled otherwise.

    The form's hash is a second join key.  It has both sides shuffled for the join itself
    (the catalog side is already grouped by form), and only such shuffles can be split
    when a popular name fills one partition.
    """
    forms = catalog_forms(catalog).withColumn("form_hash", F.xxhash64("form"))
    req = (requests.withColumn("form", encode.encoded_form(F.lower(F.col(text_col))))
           .withColumn("form_hash", F.xxhash64("form")))
    return (req.join(forms, ["form", "form_hash"], "left")
            .withColumn("n_candidates", F.coalesce("n_candidates", F.lit(0)).cast("long"))
            .drop("form", "form_hash"))


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.int64)


def _levenshtein_to_all(text: str, keys: np.ndarray, lens: np.ndarray) -> np.ndarray:
    """Edit distance from `text` to every key at once.

    keys: (K, L) code points padded with -1; lens: key lengths.  One DP row per
    character of the text, vectorised over keys; insertions are a running
    minimum along each row.
    """
    k_count, width = keys.shape
    cols = np.arange(width + 1)
    prev = np.broadcast_to(cols, (k_count, width + 1)).astype(np.int64)
    first = np.empty((k_count, 1), dtype=np.int64)
    for i, ch in enumerate(_code_points(text), start=1):
        tmp = np.minimum(prev[:, :-1] + (keys != ch), prev[:, 1:] + 1)
        first.fill(i)
        prev = np.minimum.accumulate(np.concatenate([first, tmp], axis=1) - cols, axis=1) + cols
    return prev[np.arange(k_count), lens]


class _BitKeys:
    """Keys of at most 63 characters as bit masks, one 64-bit word per key, for bit-parallel
    edit distance of many pairs of a text and a key at once.

    Most pairs are ruled out first.  A text and a key that share `s` characters, counting
    repeats, are at least `max(lengths) - s` edits apart; `s` is a product of matrices that
    say which string has which character for the n-th time.
    """

    def __init__(self, keys: list[str]):
        self.lens = np.array([len(k) for k in keys], dtype=np.int64)
        self.high = np.array([1 << (len(k) - 1) if k else 0 for k in keys], dtype=np.uint64)
        self.ones = np.array([(1 << len(k)) - 1 for k in keys], dtype=np.uint64)
        self.chars = {c: i for i, c in enumerate(sorted({c for k in keys for c in k}), start=1)}
        self.peq = np.zeros((len(self.chars) + 1, len(keys)), dtype=np.uint64)
        self.slots: dict[tuple[str, int], int] = {}
        for j, k in enumerate(keys):
            for i, ch in enumerate(k):
                self.peq[self.chars[ch], j] |= np.uint64(1 << i)
            for slot in _numbered(k):
                self.slots.setdefault(slot, len(self.slots))
        self.has = self._has(keys)

    def _has(self, strings: list[str]) -> np.ndarray:
        has = np.zeros((len(strings), len(self.slots)), dtype=np.float32)
        for i, s in enumerate(strings):
            has[i, [self.slots[slot] for slot in _numbered(s) if slot in self.slots]] = 1
        return has

    def nearest(self, texts: list[str]) -> list[tuple[int, int]]:
        """Per text, the smallest Levenshtein distance to a key and the first key that has it."""
        found: list[tuple[int, int]] = [(0, 0)] * len(texts)
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        for at in range(0, len(order), TEXTS_AT_ONCE):
            part = order[at:at + TEXTS_AT_ONCE]
            for i, pair in zip(part, self._nearest([texts[i] for i in part])):
                found[i] = pair
        return found

    def _nearest(self, texts: list[str]) -> list[tuple[int, int]]:
        """The same for a few texts, the longest first."""
        n, k = len(texts), len(self.lens)
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        codes = np.zeros((n, int(sizes[0])), dtype=np.int64)
        for i, t in enumerate(texts):
            codes[i, :len(t)] = [self.chars.get(c, 0) for c in t]
        bound = np.maximum(sizes[:, None], self.lens) - (self._has(texts) @ self.has.T).astype(np.int64)
        tried = min(8, k)
        likely = np.argpartition(bound, tried - 1, axis=1)[:, :tried]
        best = self._distances(codes, sizes, np.repeat(np.arange(n), tried), likely.ravel()).reshape(n, tried).min(axis=1)
        # Every key that could be as near is compared, so each text has at least the one found above.
        rows, cols = np.nonzero(bound <= best[:, None])
        ranked = self._distances(codes, sizes, rows, cols) * k + cols
        return [divmod(int(r), k) for r in np.minimum.reduceat(ranked, np.searchsorted(rows, np.arange(n)))]

    def _distances(self, codes: np.ndarray, sizes: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
        """Levenshtein distance of each pair of text and key (column-wise bit-vector recurrence).

        Pairs come with the longest texts first, so those with a character left are always the first ones.
        """
        one = np.uint64(1)
        pv, high, score = self.ones[cols], self.high[cols], self.lens[cols]
        mv = np.zeros(len(cols), dtype=np.uint64)
        live = np.searchsorted(-sizes[rows], -np.arange(codes.shape[1]), side="left")
        for i, n in enumerate(live):
            pv, mv, high = pv[:n], mv[:n], high[:n]
            eq = self.peq[codes[rows[:n], i], cols[:n]]
            xv = eq | mv
            xh = (((eq & pv) + pv) ^ pv) | eq
            ph = mv | ~(xh | pv)
            mh = pv & xh
            score[:n] += (ph & high) != 0
            score[:n] -= (mh & high) != 0
            ph = (ph << one) | one
            mh = mh << one
            pv = mh | ~(xv | ph)
            mv = ph & xv
        # Empty keys: the distance is the text's length.
        return np.where(self.lens[cols] == 0, sizes[rows], score)


def _numbered(text: str) -> list[tuple[str, int]]:
    """Each character of a text with how often it has come up so far."""
    seen: dict[str, int] = {}
    found = []
    for c in text:
        seen[c] = seen.get(c, 0) + 1
        found.append((c, seen[c]))
    return found


def _levenshtein_pair(long_cp: np.ndarray, short: str) -> int:
    """Edit distance of two strings, looping over the shorter and vectorised along the longer."""
    cols = np.arange(len(long_cp) + 1)
    prev = cols.copy()
    buf = np.empty(len(long_cp) + 1, dtype=np.int64)
    for i, ch in enumerate(_code_points(short), start=1):
        buf[0] = i
        np.minimum(prev[:-1] + (long_cp != ch), prev[1:] + 1, out=buf[1:])
        prev = np.minimum.accumulate(buf - cols) + cols
    return int(prev[-1])


def _is_subsequence(short: str, text: str) -> bool:
    it = iter(text)
    return all(c in it for c in short)


def _char_counts(keys: list[str]) -> tuple[list[str], np.ndarray]:
    """The keys' alphabet and a (keys x alphabet) matrix of character counts."""
    alphabet = sorted({c for k in keys for c in k})
    pos = {c: i for i, c in enumerate(alphabet)}
    counts = np.zeros((len(keys), max(len(alphabet), 1)), dtype=np.int64)
    for j, k in enumerate(keys):
        for c in k:
            counts[j, pos[c]] += 1
    return alphabet, counts


def _nearest_long(text: str, key_list: list[str], lens: np.ndarray, ids: np.ndarray,
                  alphabet: list[str] | None = None, counts: np.ndarray | None = None) -> tuple[int, int]:
    """Nearest key to a text longer than every key.

    Keys are compared in order of a lower bound and the search stops once the
    bound exceeds the best distance.  The bound is m - I, with m the text length
    and I the size of the multiset intersection of the text's and the key's
    characters: every text character not matched to an equal key character costs
    at least one edit.  A key that is a subsequence of the text reaches m - len(key),
    which then equals the bound.
    """
    m = len(text)
    if alphabet is None or counts is None:
        alphabet, counts = _char_counts(key_list)
    have = np.array([text.count(c) for c in alphabet] or [0], dtype=np.int64)
    shared = np.minimum(counts, have).sum(axis=1)
    bound = np.maximum(m - shared, np.abs(m - lens))
    order = np.lexsort((ids, bound))
    best_d, best_c = None, None
    cp = None
    for j in order:
        lb = int(bound[j])
        if best_d is not None and lb > best_d:
            break
        if best_d is not None and lb == best_d and ids[j] > best_c:
            continue
        key = key_list[j]
        if shared[j] == len(key) and len(key) <= m and _is_subsequence(key, text):
            d = m - len(key)
        else:
            if cp is None:
                cp = _code_points(text)
            d = _levenshtein_pair(cp, key)
        if best_d is None or d < best_d or (d == best_d and ids[j] < best_c):
            best_d, best_c = d, int(ids[j])
    return best_c, best_d


def nearest_names(requests: DataFrame, catalog: DataFrame, text_col: str = "text",
                  max_keys: int = MAX_CLASSES) -> DataFrame:
    """For each request, the catalog key with the smallest Levenshtein distance (code points)
    to its lower-cased, untrimmed text; the smallest class_id wins a tie.

    No key is passed over that could be the nearest: the catalog is bounded by the
    model size (`max_keys`), shipped once to each task, and compared with vectorised
    NumPy.  Exact names are answered from a dictionary.  A text that many requests
    have in common is compared once, and its answer joined to them.
    """
    keys = catalog.select("class_id", "key").orderBy("class_id").limit(max_keys + 1).collect()
    if len(keys) > max_keys:
        raise ValueError(f"more than {max_keys} catalog keys")
    first_class: dict[str, int] = {}
    for r in keys:
        first_class.setdefault(r.key, int(r.class_id))
    uniq = sorted(first_class.items(), key=lambda kv: kv[1])
    width = max([len(k) for k, _ in uniq] + [1])
    arr = np.full((len(uniq), width), -1, dtype=np.int64)
    for j, (k, _) in enumerate(uniq):
        arr[j, :len(k)] = [ord(c) for c in k]
    lens = np.array([len(k) for k, _ in uniq], dtype=np.int64)
    ids = np.array([c for _, c in uniq], dtype=np.int32)
    ship_package(requests.sparkSession)
    key_list = [k for k, _ in uniq]
    bc = requests.sparkSession.sparkContext.broadcast((first_class, arr, lens, ids, key_list))

    @F.pandas_udf("struct<class_id:int,distance:int>")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        exact, karr, klens, kids, keys_ = bc.value
        short = [j for j, k in enumerate(keys_) if len(k) <= 63]
        longer = [j for j, k in enumerate(keys_) if len(k) > 63]
        alphabet, counts = _char_counts(keys_)
        found: dict[str, tuple[int | None, int | None]] = {}
        middling = []
        for t in texts.unique():
            if t in exact:
                found[t] = (exact[t], 0)
            elif len(kids) == 0:
                found[t] = (None, None)
            elif len(t) > 2 * karr.shape[1]:
                found[t] = _nearest_long(t, keys_, klens, kids, alphabet, counts)
            else:
                middling.append(t)
        near = _BitKeys([keys_[j] for j in short]).nearest(middling) if short else [None] * len(middling)
        for t, pair in zip(middling, near):
            cands = [(pair[0], int(kids[short[pair[1]]]))] if pair else []
            if longer:
                d = _levenshtein_to_all(t, karr[longer], klens[longer])
                j = int(np.lexsort((kids[longer], d))[0])
                cands.append((int(d[j]), int(kids[longer][j])))
            distance, class_id = min(cands)
            found[t] = (class_id, distance)
        out = [found[t] for t in texts]
        return pd.DataFrame({"class_id": pd.array([c for c, _ in out], dtype="Int32"),
                             "distance": pd.array([d for _, d in out], dtype="Int32")})

    # The text's hash is a second join key for the reason given in `exact_match`.
    asked = requests.withColumn("_asked", F.lower(text_col)).withColumn("_hash", F.xxhash64("_asked"))
    answers = (spread(asked.select("_asked", "_hash").distinct(), "_hash").withColumn("_n", nearest("_asked"))
               .select("_asked", "_hash", F.col("_n.class_id").alias("class_id"), F.col("_n.distance").alias("distance")))
    return asked.join(answers, ["_asked", "_hash"], "left").drop("_asked", "_hash")
