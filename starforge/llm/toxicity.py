"""Toxicity scores from a small bidirectional gated recurrent network.

Each word enters as a vector for the word itself and one for its character 3- and 5-grams,
so that unseen forms of a known stem still count.  A gated recurrent network reads windows of
``WINDOW`` words in both directions and attention pools its states into one score.  All
windows of a text overlap by half, and the strongest decides.  Words keep only letters,
digits and characters beyond ASCII, with ASCII case folded.

The network is trained in numpy on the driver, from at most ``SAMPLE_DOCS`` labelled documents
of each class of up to ``SAMPLE_BYTES`` bytes.  A document's label says nothing about each of
its windows, so after the first epoch only its strongest window is trained.  The last step
fits scores to probabilities, with the share of toxic documents among all labels.

Null texts, and texts without words, score the share of toxic ones among their labelled like, or 0 if
none is labelled.  Without labels of both classes there is nothing to learn, which is an error; only an
empty table needs no labels.  Repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from starforge.llm.words import ALPHANUMERIC, Words, find_words, text_slices
from starforge.session import read_table

WINDOW = 48
STRIDE = WINDOW // 2
SAMPLE_DOCS = 600
SAMPLE_BYTES = 32 << 10
THRESHOLD = 0.7
STEPS = 100
_ROWS = 1 << 14  # of each embedding table
_WIDTH = 8  # of an embedding
_STATE = 8  # of the network in each direction
_SCORED = 1024  # windows scored at once


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class _Inputs:
    """The distinct words of a slice of texts, their table rows, and every window of every text."""

    def __init__(self, words: Words):
        hashes = words.hashes()
        distinct, first, self.ids = np.unique(hashes, return_index=True, return_inverse=True)
        self.word_rows = (distinct % np.uint64(_ROWS)).astype(np.int64)
        # The words' bytes with two blanks around each, so that n-grams see where a word begins and ends.
        sizes = words.ends[first] - words.starts[first]
        begins = np.cumsum(sizes + 4) - sizes - 2
        at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        raw = np.zeros(int((sizes + 4).sum()) + 4, np.uint64)
        place = np.repeat(begins, sizes) + at
        raw[place] = words.data[np.repeat(words.starts[first], sizes) + at]
        short = raw[place - 1] + (raw[place] << np.uint64(8)) + (raw[place + 1] << np.uint64(16))
        long = short + (raw[place - 2] << np.uint64(24)) + (raw[place + 2] << np.uint64(32)) + np.uint64(1 << 41)
        grams = np.stack([short, long], axis=1) * np.uint64(0x9E3779B97F4A7C15)
        self.gram_rows = (grams >> np.uint64(50)).astype(np.int64).ravel()
        self.gram_first = 2 * (np.cumsum(sizes) - sizes)
        self.gram_owner = np.repeat(np.arange(len(sizes)), 2 * sizes)
        counts = words.counts
        per_text = np.where(counts > 0, np.maximum(0, -(-(counts - WINDOW) // STRIDE)) + 1, 0)
        self.owner = np.repeat(np.arange(len(counts)), per_text)
        nth = np.arange(len(self.owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        self.begin = words.first[self.owner] + STRIDE * nth
        self.size = np.minimum(WINDOW, words.first[self.owner + 1] - self.begin)

    def windows(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(distinct word of each step, whether the window has that step)."""
        steps = np.arange(WINDOW)
        there = steps < self.size[which, None]
        return self.ids[np.where(there, self.begin[which, None] + steps, 0)], there


class Network:
    """Embeddings, two gated recurrent passes, attention, and a logistic output."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)
        self.tables = {"word": np.zeros((_ROWS, _WIDTH), np.float32), "gram": np.zeros((_ROWS, _WIDTH), np.float32)}
        self.weights = {
            "into": draw(2, 2 * _WIDTH, 3 * _STATE),
            "start": np.zeros((2, 1, 3 * _STATE), np.float32),
            "state": draw(2, _STATE, 3 * _STATE),
            "look": 0.1 * draw(2 * _STATE, 1),
            "out": draw(2 * _STATE, 1),
            "bias": np.zeros((1, 1), np.float32),
        }
        self.scale, self.shift = 1.0, 0.0
        self.wordless = 0.0  # the score of texts without words

    def vectors(self, inputs: _Inputs) -> np.ndarray:
        """One input vector for each distinct word."""
        words = self.tables["word"][inputs.word_rows]
        if not len(words):
            return np.zeros((0, 2 * _WIDTH), np.float32)
        grams = np.add.reduceat(self.tables["gram"][inputs.gram_rows], inputs.gram_first, axis=0)
        return np.concatenate([words, 0.5 * grams], axis=1)

    def read(self, entries: np.ndarray, there: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logits of windows; ``entries`` (direction, step, window, 3 * state) are the inputs' share of the gates."""
        n, h = there.shape[0], _STATE
        states = np.zeros((2, WINDOW, n, h), np.float32)
        present = there.T[:, :, None].astype(np.float32)
        for way, steps in ((0, range(WINDOW)), (1, range(WINDOW - 1, -1, -1))):
            state = np.zeros((n, h), np.float32)
            for t in steps:
                own = state @ self.weights["state"][way]
                gates = _sigmoid(entries[way, t, :, : 2 * h] + own[:, : 2 * h])
                new = np.tanh(entries[way, t, :, 2 * h :] + gates[:, h:] * own[:, 2 * h :])
                move = (1 - gates[:, :h]) * present[t]
                if keep is not None:
                    keep.append((way, t, state, own[:, 2 * h :], gates, new, move))
                state = state + move * (new - state)
                states[way, t] = state
        both = np.concatenate([states[0], states[1]], axis=2)
        look = np.where(present > 0, both @ self.weights["look"], np.float32(-30))
        look = np.exp(look - look.max(axis=0))
        look /= look.sum(axis=0)
        pooled = (look * both).sum(axis=0)
        if keep is not None:
            keep.append((both, look, pooled, present))
        return (pooled @ self.weights["out"] + self.weights["bias"])[:, 0]

    def entries(self, vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
        made = vectors @ self.weights["into"] + self.weights["start"]
        return made[:, ids.T]

    def strongest(self, inputs: _Inputs, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Each text's highest window logit and that window; texts without words have -inf and -1."""
        made = self.vectors(inputs) @ self.weights["into"] + self.weights["start"]
        logits = np.zeros(len(inputs.owner), np.float32)
        for s in range(0, len(logits), _SCORED):
            ids, there = inputs.windows(np.arange(s, min(s + _SCORED, len(logits))))
            logits[s : s + _SCORED] = self.read(made[:, ids.T], there)
        best, window = np.full(texts, -np.inf, np.float32), np.full(texts, -1)
        order = np.argsort(logits, kind="stable")
        best[inputs.owner[order]], window[inputs.owner[order]] = logits[order], order
        return best, window

    def gradients(self, inputs: _Inputs, which: np.ndarray, labels: np.ndarray) -> tuple[dict, np.ndarray, np.ndarray]:
        """Of the mean log loss: by weight, and by the vector of each distinct word that occurs."""
        ids, there = inputs.windows(which)
        distinct, back = np.unique(ids, return_inverse=True)
        vectors = self.vectors(inputs)[distinct]
        back = back.reshape(ids.shape)
        entries = self.entries(vectors, back)
        kept: list = []
        logits = self.read(entries, there, kept)
        both, look, pooled, present = kept.pop()
        h, w = _STATE, self.weights
        error = ((_sigmoid(logits) - labels) / len(labels))[:, None].astype(np.float32)
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        grads["out"], grads["bias"][0, 0] = pooled.T @ error, error.sum()
        d_pooled = error @ w["out"].T
        d_look = look * ((both * d_pooled).sum(axis=2, keepdims=True) - (pooled * d_pooled).sum(axis=1)[None, :, None])
        d_look *= present
        grads["look"] = np.einsum("tnh,tno->ho", both, d_look)
        d_both = look * d_pooled + d_look * w["look"][:, 0]
        d_entries = np.zeros_like(entries)
        d_state = None
        last = None
        for way, t, state, own, gates, new, move in reversed(kept):
            if way != last:
                d_state, last = np.zeros_like(state), way
            d_state = d_state + d_both[t, :, way * h : (way + 1) * h]
            d_new = d_state * move * (1 - new * new)
            d_z = -d_state * present[t] * (new - state) * gates[:, :h] * (1 - gates[:, :h])
            d_r = d_new * own * gates[:, h:] * (1 - gates[:, h:])
            d_entries[way, t] = np.concatenate([d_z, d_r, d_new], axis=1)
            d_own = np.concatenate([d_z, d_r, d_new * gates[:, h:]], axis=1)
            grads["state"][way] += state.T @ d_own
            d_state = d_state * (1 - move) + d_own @ w["state"][way].T
        order = np.argsort(back.T.ravel(), kind="stable")
        edges = np.searchsorted(back.T.ravel()[order], np.arange(len(distinct)))
        d_made = np.add.reduceat(d_entries.reshape(2, -1, 3 * h)[:, order], edges, axis=1)
        grads["into"] = np.einsum("ui,duo->dio", vectors, d_made)
        grads["start"] = d_made.sum(axis=1, keepdims=True)
        return grads, distinct, np.einsum("duo,dio->ui", d_made, w["into"])


def train(texts: list[str], labels: np.ndarray, share: float, epochs: int = 4, batch: int = 256) -> Network:
    """Fit a network to labelled texts; ``share`` is the share of toxic documents to expect.

    A small sample is gone through more often, in smaller batches, for ``STEPS`` steps at least.
    """
    slices = text_slices(pa.array(texts, pa.string()), 1 << 40)
    _, _, data, offsets = next(slices)
    inputs, net, rng = _Inputs(find_words(data, offsets, ALPHANUMERIC, lower=True)), Network(), np.random.default_rng(7)
    owner_labels = labels[inputs.owner].astype(np.float32)
    mean = {k: np.zeros_like(v) for k, v in net.weights.items()}
    square = {k: np.zeros_like(v) for k, v in net.weights.items()}
    table_square = {k: np.full(_ROWS, 1e-8, np.float32) for k in net.tables}
    step = 0
    batch = min(batch, max(16, len(texts) // 8))
    epochs = max(epochs, -(-STEPS * batch // (2 * len(texts))))
    for epoch in range(epochs):
        # A toxic text may have clean windows, a clean text has no toxic one.
        strong = net.strongest(inputs, len(texts))[1] if epoch else None
        which = np.arange(len(inputs.owner))
        if strong is not None:
            clean = rng.permutation(which[owner_labels == 0])[: len(texts)]
            which = np.union1d(strong[strong >= 0], clean)
        elif len(which) > 4 * len(texts):
            which = rng.permutation(which)[: 4 * len(texts)]
        which = rng.permutation(which)
        for s in range(0, len(which), batch):
            part = which[s : s + batch]
            grads, words, d_vectors = net.gradients(inputs, part, owner_labels[part])
            step += 1
            for k, g in grads.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                net.weights[k] -= 0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
            touched = np.flatnonzero(np.isin(inputs.gram_owner, words))
            of = np.searchsorted(words, inputs.gram_owner[touched])
            for name, rows, d in (
                ("word", inputs.word_rows[words], d_vectors[:, :_WIDTH]),
                ("gram", inputs.gram_rows[touched], 0.5 * d_vectors[of, _WIDTH:]),
            ):
                order = np.argsort(rows, kind="stable")
                unique, edges = np.unique(rows[order], return_index=True)
                total = np.add.reduceat(d[order], edges, axis=0)
                table_square[name][unique] += (total * total).mean(axis=1)
                net.tables[name][unique] -= 0.1 * total / np.sqrt(table_square[name][unique])[:, None]
    best, _ = net.strongest(inputs, len(texts))
    known = np.isfinite(best)
    _calibrate(net, best[known].astype(float), labels[known].astype(float), share)
    return net


def _calibrate(net: Network, logits: np.ndarray, labels: np.ndarray, share: float) -> None:
    """Logistic fit of labels to text logits, moved from the sample's share of toxic texts to ``share``."""
    centre, spread = logits.mean(), logits.std() + 1e-6
    x = np.stack([(logits - centre) / spread, np.ones_like(logits)], axis=1)
    target, fit = 0.02 + 0.96 * labels, np.zeros(2)
    for _ in range(30):
        p = _sigmoid(x @ fit)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        fit += np.linalg.solve(hessian, x.T @ (target - p) - 1e-2 * fit)
    sample = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
    net.scale = fit[0] / spread
    net.shift = fit[1] - fit[0] * centre / spread + np.log(share / (1 - share)) - np.log(sample / (1 - sample))


def fit_network(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Network:
    """Train on a bounded sample of ``docs`` whose ``labels`` are 0 or 1."""
    if docs.isEmpty():
        return Network()
    marked = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).filter("label in (0, 1)")
    totals = {r.label: r["count"] for r in marked.groupBy("label").count().collect()}
    if len(totals) < 2:
        raise ValueError("labels of both classes are needed to learn toxicity")
    picked = None
    for value in (0, 1):
        own = marked.filter(F.col("label") == value).orderBy(F.xxhash64("key"), "key").limit(SAMPLE_DOCS)
        picked = own if picked is None else picked.unionByName(own)
    rows = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .filter((F.octet_length("text") <= SAMPLE_BYTES) & (F.octet_length("text") > 0))
        .join(F.broadcast(picked), "key")
        .select("key", "text", "label")
        .collect()
    )
    if len({r.label for r in rows}) < 2:
        raise ValueError("labelled documents of both classes are needed to learn toxicity")
    rows.sort(key=lambda r: (r.key, r.text))
    net = train([r.text for r in rows], np.array([r.label for r in rows]), totals[1] / (totals[0] + totals[1]))
    wordless = docs.filter(~F.coalesce(F.col(text).rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"), F.lit(False)))
    net.wordless = wordless.select(F.col(key).alias("key")).join(marked, "key").agg(F.avg("label")).first()[0] or 0.0
    return net


def score_texts(docs: DataFrame, text: str, net: Network, name: str = "score") -> DataFrame:
    """``docs`` with all columns and a toxicity ``name`` from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(net)
    place = docs.columns.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(place), 1 << 20):
                inputs = _Inputs(find_words(data, offsets, ALPHANUMERIC, lower=True))
                best, _ = shared.value.strongest(inputs, end - row)
                made = _sigmoid(best.astype(float) * shared.value.scale + shared.value.shift)
                made[~np.isfinite(best)] = shared.value.wordless
                part = batch.slice(row, end - row)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(made)], [*batch.schema.names, name])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def in_held_out(key: Column) -> Column:
    """Whether a document is kept from learning: a third of them, by checksum of the key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of ``documents``, learnt from the labels that aren't held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    net = fit_network(docs, labels.filter(~in_held_out(F.col("doc_id"))))
    # The text itself isn't needed behind the score.
    scored = score_texts(docs.select("text", "doc_id"), "text", net)
    return scored.select(
        "doc_id",
        in_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
