"""Toxic spans and document scores from a linear-chain conditional random field.

Labels mark whole documents, so token labels are derived first: a word counts
as toxic where it stands in a toxic document and is far more common in toxic
than in clean documents. Documents that share their smallest hash of three
words, as near copies mostly do, count once, so the words of a much copied
document don't look toxic.

The field has two states, toxic and clean, and tags chains of ``CHAIN`` words.
The evidence for a word is the word itself, its stem (the first ``STEM``
bytes) and its two neighbours. The
marginals of the forward-backward pass give the offending spans. A document's
score combines its highest marginal and its expected number of toxic words, by
a logistic regression on the labelled documents.

Missing and empty texts have no words and score as documents without toxic
words do. Rows are judged one by one: missing ids and repeated rows stay as
they are, and other columns are ignored.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.rows import id_and_text, restore_id
from retailstar.llm.words import ALPHANUMERIC, Words, chunks, find_words, grams, per_text

# Words per chain, and hashed weights per kind of evidence.
CHAIN = 32
BUCKETS = 1 << 18
STEM = 8
KINDS = 4
# Marginal from which a word is reported as a toxic span.
SPAN_AT = 0.5
# Labelled documents that training uses, half of them toxic where there are enough.
TRAINING_DOCUMENTS = 4_000


@dataclass
class ChainModel:
    """Weights of the toxic state (word, stem, word before, word after), transitions and calibration."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray
    calibration: np.ndarray


def tokenize(texts: Sequence[str | None]) -> Words:
    return find_words(texts, ALPHANUMERIC, fold_case=True, stem=STEM)


def _without_texts(texts: Sequence[str | None]) -> Words:
    """The words of many texts, found a part at a time; their places in the texts are left out."""
    parts = [tokenize(texts[lo:hi])._replace(starts=None, ends=None, data=b"") for lo, hi in chunks(texts)]
    none = np.zeros(0, np.uint64)
    counts = np.concatenate([np.zeros(1, np.int64), *(np.diff(w.offsets) for w in parts)])
    return Words(np.concatenate([none, *(w.hashes for w in parts)]), np.cumsum(counts), none, none, none, b"",
                 np.concatenate([none, *(w.stems for w in parts)]))


def _chains(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers as a matrix with one chain per row, and which cells hold a word."""
    n = np.diff(words.offsets)
    per_text = -(-n // CHAIN)
    text = np.repeat(np.arange(len(n)), per_text)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    cells = (words.offsets[text] + nth * CHAIN)[:, None] + np.arange(CHAIN)
    return cells, cells < words.offsets[text + 1][:, None]


def _evidence(words: Words, cells: np.ndarray, real: np.ndarray) -> np.ndarray:
    """Weight indexes of each cell: shape chains x CHAIN x KINDS."""
    def bucket(hashes: np.ndarray) -> np.ndarray:
        own = (hashes % np.uint64(BUCKETS - 1)).astype(np.int32) + 1
        return np.where(real, own[np.minimum(cells, len(own) - 1)], 0)

    at, stem = bucket(words.hashes), bucket(words.stems)
    before, after = np.zeros_like(at), np.zeros_like(at)
    before[:, 1:], after[:, :-1] = at[:, :-1], at[:, 1:]
    return np.stack([at, stem + BUCKETS, before + 2 * BUCKETS, after + 3 * BUCKETS], axis=2)


def _forward_backward(emission: np.ndarray, real: np.ndarray, transitions: np.ndarray):
    """Marginals of the toxic state, and expected transitions summed over all chains."""
    # One row per word of the chains. Both passes keep the share of the toxic state; the clean one has the rest.
    toxic = np.exp(np.clip(np.where(real, emission, -30.0), -30, 30)).T.copy()
    used = real.T.copy()
    (s00, s01), (s10, s11) = np.exp(transitions)
    alpha, beta = np.empty_like(toxic), np.full_like(toxic, 0.5)
    alpha[0] = toxic[0] / (1 + toxic[0])
    for t in range(1, len(toxic)):
        a1, a0 = alpha[t - 1], 1 - alpha[t - 1]
        x1 = (a0 * s01 + a1 * s11) * toxic[t]
        alpha[t] = x1 / (x1 + a0 * s00 + a1 * s10)
    expected = np.zeros((2, 2))
    for t in range(len(toxic) - 1, 0, -1):
        after1, after0 = toxic[t] * beta[t], 1 - beta[t]
        y1, y0 = s10 * after0 + s11 * after1, s00 * after0 + s01 * after1
        beta[t - 1] = y1 / (y0 + y1)
        a1, a0 = alpha[t - 1], 1 - alpha[t - 1]
        share = used[t] / (a0 * y0 + a1 * y1)
        expected += [[s00 * (share * a0) @ after0, s01 * (share * a0) @ after1],
                     [s10 * (share * a1) @ after0, s11 * (share * a1) @ after1]]
    both = alpha * beta
    return (both / (both + (1 - alpha) * (1 - beta))).T, expected


def token_marginals(model: ChainModel, words: Words) -> np.ndarray:
    """Probability that each word is toxic."""
    out = np.zeros(len(words.hashes))
    if len(out):
        cells, real = _chains(words)
        emission = model.weights[_evidence(words, cells, real)].sum(2) + model.bias
        # A chain without any evidence beyond the bias has no toxic word: most chains end here.
        active = (emission > model.bias + 0.5).any(1)
        if active.any():
            marginal, _ = _forward_backward(emission[active], real[active], model.transitions)
            out[cells[active][real[active]]] = marginal[real[active]]
    return out


def _families(words: Words) -> np.ndarray:
    """A number for each text that near copies of it mostly share."""
    hashes, first = grams(words, 3)
    smallest = np.full(len(words.offsets) - 1, np.iinfo(np.uint64).max, dtype=np.uint64)
    np.minimum.at(smallest, words.text_index()[first], hashes)
    return np.unique(smallest, return_inverse=True)[1]


def toxic_words(words: Words, toxic: np.ndarray, least: int = 5, ratio: float = 20.0) -> np.ndarray:
    """Label of each word: whether it or its stem is typical of toxic documents, and it stands in one."""
    text = words.text_index()
    family = _families(words)
    n_bad, n_good = len(set(family[toxic])), len(set(family[~toxic]))
    labels = np.zeros(len(text), dtype=bool)
    for form in (words.hashes, words.stems):
        names, word = np.unique(form, return_inverse=True)
        pair = np.unique((word * (family.max() + 1) + family[text]) * 2 + toxic[text])
        inside, named = pair % 2 == 1, pair // 2 // (family.max() + 1)
        bad, good = np.bincount(named, inside, len(names)), np.bincount(named, ~inside, len(names))
        labels |= ((bad >= least) & (bad / max(n_bad, 1) >= ratio * (good + 0.5) / max(n_good, 1)))[word]
    return labels & toxic[text]


def train(texts: Sequence[str | None], toxic: Sequence[bool], epochs: int = 25, rate: float = 1.0) -> ChainModel:
    """Fit the field to labelled documents by adaptive gradient steps, then calibrate document scores."""
    toxic = np.asarray(toxic, dtype=bool)
    words = _without_texts(texts)
    model = ChainModel(np.zeros(KINDS * BUCKETS), -4.0, np.zeros((2, 2)), np.zeros(3))
    if len(words.hashes):
        labels = toxic_words(words, toxic)
        cells, real = _chains(words)
        truth = labels[np.minimum(cells, len(labels) - 1)] & real
        # All chains with a toxic word, and five times as many others, evenly spread.
        others = np.flatnonzero(~truth.any(1))
        spread = others[:: max(1, len(others) // (5 * max(int(truth.any(1).sum()), 100)))]
        use = np.concatenate([np.flatnonzero(truth.any(1)), spread])
        evidence, real, truth = _evidence(words, cells[use], real[use]), real[use], truth[use]
        seen = np.zeros((2, 2))
        for a in (0, 1):
            for b in (0, 1):
                seen[a, b] = ((truth[:, :-1] == a) & (truth[:, 1:] == b) & real[:, 1:]).sum()
        # Neighbours are weaker evidence than the word itself.
        decay = np.repeat([0.01, 0.01, 1.0, 1.0], BUCKETS)
        squares, square_t, square_b = np.full(KINDS * BUCKETS, 1e-8), np.full((2, 2), 1e-8), 1e-8
        for _ in range(epochs):
            marginal, expected = _forward_backward(model.weights[evidence].sum(2) + model.bias, real, model.transitions)
            error = np.where(real, truth - marginal, 0.0)
            slope = np.bincount(evidence.ravel(), np.repeat(error.ravel(), KINDS), KINDS * BUCKETS) - decay * model.weights
            slope[::BUCKETS] = 0  # an empty cell carries no evidence
            squares += slope ** 2
            model.weights += rate * slope / np.sqrt(squares)
            slope_t, slope_b = seen - expected - 0.1 * model.transitions, error.sum()
            square_t, square_b = square_t + slope_t ** 2, square_b + slope_b ** 2
            model.transitions += 0.2 * slope_t / np.sqrt(square_t)
            model.bias += 0.2 * slope_b / np.sqrt(square_b)
    model.weights = model.weights.astype(np.float32)
    del words
    summaries = []
    for lo, hi in chunks(texts):
        part = tokenize(texts[lo:hi])
        summaries.append(_summary(part, token_marginals(model, part)))
    if summaries:
        _calibrate(model, np.concatenate(summaries), toxic)
    return model


def _summary(words: Words, marginal: np.ndarray) -> np.ndarray:
    """Per text: log-odds of the highest marginal, log of the expected toxic words, and 1."""
    top = np.zeros(len(words.offsets) - 1)
    np.maximum.at(top, words.text_index(), marginal)
    top = np.clip(top, 1e-3, 1 - 1e-3)
    expected = np.log1p(per_text(words, np.where(marginal >= 0.1, marginal, 0.0)))
    return np.column_stack([np.log(top / (1 - top)), expected, np.ones_like(top)])


def _calibrate(model: ChainModel, x: np.ndarray, toxic: np.ndarray) -> None:
    # Logistic regression by Newton steps, slightly damped for separable labels.
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (toxic - p) - 0.1 * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w = w + np.clip(np.linalg.solve(curve, slope), -2, 2)
    model.calibration = w


def score_texts(model: ChainModel, texts: Sequence[str | None]) -> pd.DataFrame:
    """``score`` and ``spans`` (start, end and probability of each toxic word, in code points)."""
    words = tokenize(texts)
    marginal = token_marginals(model, words)
    spans: list[list[dict]] = [[] for _ in texts]
    text_of = words.text_index()
    for w in np.flatnonzero(marginal >= SPAN_AT):
        start, end = words.span(w, text_of[w])
        spans[text_of[w]].append({"start": start, "end": end, "probability": float(marginal[w])})
    score = 1 / (1 + np.exp(-np.clip(_summary(words, marginal) @ model.calibration, -30, 30)))
    return pd.DataFrame({"score": score, "spans": spans})


def training_sample(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCUMENTS) -> DataFrame:
    """At most ``size`` labelled texts, up to half of them toxic, chosen by a hash of the id.

    ``labels`` has ``doc_id`` and a 0/1 column ``toxic``; ``docs`` has ``doc_id`` and ``text``.
    """
    order = F.xxhash64("doc_id")
    named = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
    chosen = named.where("toxic = 1").orderBy(order, "doc_id").limit(size // 2).unionByName(
        named.where("toxic = 0").orderBy(order, "doc_id").limit(size // 2))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def fit(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCUMENTS) -> ChainModel:
    """Train on a bounded sample of labelled documents; scores keep the labels' share of toxic documents.

    Training runs in one task, so the driver only receives the model.
    """
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = pd.concat([pd.DataFrame({"text": [], "toxic": []}), *batches]).sort_values(["text", "toxic"])
        toxic = sample["toxic"].to_numpy() == 1
        model = train(sample["text"].tolist(), toxic)
        if counts.get(1) and counts.get(0) and toxic.any() and not toxic.all():
            model.calibration[2] += np.log(counts[1] / counts[0]) - np.log(toxic.sum() / (~toxic).sum())
        yield pd.DataFrame({"model": [pickle.dumps(model)]})

    fitted = training_sample(docs, labels, size).repartition(1).mapInPandas(run, "model binary").collect()
    return pickle.loads(fitted[0]["model"]) if fitted else train([], [])


def score(docs: DataFrame, model: ChainModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``score`` (0 to 1) and ``spans`` of its whole text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lo, hi in chunks(batch["_text"]):
                part = batch.iloc[lo:hi].reset_index(drop=True)
                out = score_texts(model, part["_text"].tolist())
                out.insert(0, "_id", part["_id"])
                yield out

    schema = "_id string, score double, spans array<struct<start:int,end:int,probability:double>>"
    return restore_id(id_and_text(docs, id_col, text_col).mapInPandas(run, schema), docs, id_col)


def drop_toxic(docs: DataFrame, model: ChainModel, least: float, text_col: str = "text") -> DataFrame:
    """The rows that score below ``least``, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col)).to_pylist()
            kept = [score_texts(model, texts[lo:hi])["score"].to_numpy() < least for lo, hi in chunks(texts)]
            if kept:
                yield batch.filter(pa.array(np.concatenate(kept)))

    return docs.mapInArrow(run, docs.schema)
