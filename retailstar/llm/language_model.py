"""Log-likelihood of whole documents under a gated recurrent language model.

Words are counted over all training documents. A small recurrent network
predicts, from everything before it, each of the most frequent words or that a
rare word follows; rare words share the remaining probability by their counts.
The output is factored: first a class, then the word within it, so a step
costs two short softmaxes instead of a long one. The state runs through the
whole document, so nothing is scored without its context.

Training follows back-propagation through time truncated to ``STEPS`` words,
with the state carried across windows. Every task trains on its own documents
and the results are averaged, round by round. Each round
takes every ``ROUNDS``-th stretch of ``STRETCH`` words, spread evenly over the
corpus, and all rounds together take every word once, as the counts do.

Words lie between ASCII white space, A-Z taken as a-z, and an end token closes
each text. Missing and empty texts are that token alone. Rows are judged one by one:
missing ids and repeated rows stay as they are; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.rows import restore_id
from retailstar.llm.words import SPACED, chunks, find_words

END = np.uint64(1)
HIDDEN = 16
# Output classes, and words per class. Output 0 stands for all rare words.
CLASSES = 32
OUTPUTS = CLASSES * 32
# Words with at least 1 / COMMON of all tokens are known to every task: there are at most COMMON.
COMMON = 4_000_000
# Training: words per truncated window, parallel streams, words per stretch, and rounds that share the stretches.
STEPS, STREAMS = 16, 256
STRETCH, ROUNDS = 64, 2
# Characters of text that a task works on at a time; a longer text is taken alone.
PART = 1 << 22
# Words scored at a time, few enough for their arrays to stay in the processor's cache.
SCORED = 1 << 15


@dataclass
class Vocabulary:
    """Counts of common words (sorted by hash), their outputs, and totals over the training tokens."""

    words: np.ndarray
    counts: np.ndarray
    outputs: np.ndarray
    n_tokens: int
    n_words: int

    @classmethod
    def build(cls, words: np.ndarray, counts: np.ndarray, n_tokens: int, n_words: int) -> Vocabulary:
        order = np.argsort(words)
        words, counts = words[order], counts[order]
        outputs = np.zeros(len(words), dtype=np.int32)
        top = np.lexsort((words, -counts))[:OUTPUTS - 1]
        outputs[top] = np.arange(1, len(top) + 1)
        return cls(words, counts, outputs, n_tokens, n_words)

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Output and count of each token; count -1 if the word isn't common."""
        if not len(self.words):
            return np.zeros(len(tokens), np.int32), np.full(len(tokens), -1)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        hit = self.words[at] == tokens
        return np.where(hit, self.outputs[at], 0), np.where(hit, self.counts[at], -1)

    def output_counts(self) -> np.ndarray:
        counts = np.zeros(OUTPUTS)
        np.add.at(counts, self.outputs[self.outputs > 0], self.counts[self.outputs > 0])
        counts[0] = self.n_tokens - counts.sum()
        return counts

    def rare_total(self) -> float:
        """What the count of a rare word, plus one, is divided by for its share among them."""
        return self.output_counts()[0] + self.n_words - int((self.outputs > 0).sum()) + 1


def tokens_of(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts in a row, and where each text's tokens start (plus the total)."""
    parts, lengths = [], []
    for lo, hi in chunks(texts):
        words = find_words(texts[lo:hi], SPACED, fold_case=True)
        parts.append(np.insert(words.hashes, words.offsets[1:], END))
        lengths.append(np.diff(words.offsets) + 1)
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    return np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate(lengths))])


# Parameter blocks and their shapes: input table, recurrence, class and word outputs with biases.
SHAPES = {"x": (OUTPUTS, 3 * HIDDEN), "u": (HIDDEN, 3 * HIDDEN), "c": (HIDDEN, CLASSES), "cb": (CLASSES,),
          "w": (OUTPUTS, HIDDEN), "wb": (OUTPUTS,)}
Weights = dict[str, np.ndarray]


def flatten(weights: Weights) -> np.ndarray:
    return np.concatenate([weights[k].ravel() for k in SHAPES])


def unflatten(values: np.ndarray) -> Weights:
    out, at = {}, 0
    for name, shape in SHAPES.items():
        size = int(np.prod(shape))
        out[name] = values[at:at + size].reshape(shape).astype(np.float32)
        at += size
    return out


def first_weights(vocabulary: Vocabulary) -> Weights:
    """Weights that predict every word by its frequency, whatever came before."""
    rng = np.random.default_rng(7)
    weights = {k: rng.normal(0, 0.1, s).astype(np.float32) for k, s in SHAPES.items()}
    counts = vocabulary.output_counts().reshape(CLASSES, -1) + 0.01
    weights["c"][:], weights["w"][:] = 0, weights["w"] * 0.1
    weights["cb"] = np.log(counts.sum(1) / counts.sum()).astype(np.float32)
    weights["wb"] = np.log(counts / counts.sum(1, keepdims=True)).ravel().astype(np.float32)
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


# Arrays of units, gates and outputs have one column per word, so that sums over them run along whole rows.

def _step(u: np.ndarray, x: np.ndarray, state: np.ndarray):
    """One step of the gated unit from the recurrence ``u``, the words' inputs and the state: the new state, and what
    the way back needs."""
    r = u.T @ state
    gates = _sigmoid(x[:2 * HIDDEN] + r[:2 * HIDDEN])
    keep, reset = gates[:HIDDEN], gates[HIDDEN:]
    inner = r[2 * HIDDEN:]
    new = np.tanh(x[2 * HIDDEN:] + reset * inner)
    return new + keep * (state - new), (keep, reset, inner, new)


def _log_total(x: np.ndarray) -> np.ndarray:
    """Logarithm of each column's sum of exponentials."""
    top = x.max(0)
    return top + np.log(np.exp(x - top).sum(0))


def _softmax(x: np.ndarray) -> np.ndarray:
    """Each column's probabilities, in place."""
    x -= x.max(0)
    np.exp(x, out=x)
    x /= x.sum(0)
    return x


def _by_class(kind: np.ndarray) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """An order that sorts words by class; per class that occurs, its place in that order and its outputs."""
    order, width = np.argsort(kind.astype(np.uint8), kind="stable"), OUTPUTS // CLASSES
    bounds = np.concatenate([[0], np.cumsum(np.bincount(kind, minlength=CLASSES))])
    return order, [(slice(bounds[k], bounds[k + 1]), slice(k * width, (k + 1) * width))
                   for k in np.flatnonzero(np.diff(bounds))]


def log_probabilities(w: Weights, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Natural log-probability of each target output after its state (one row per word)."""
    kind = targets // (OUTPUTS // CLASSES)
    logits = w["c"].T @ states.T + w["cb"][:, None]
    out = logits[kind, np.arange(len(targets))] - _log_total(logits)
    order, present = _by_class(kind)
    for place, own in present:
        rows = order[place]
        inside = w["w"][own] @ states[rows].T + w["wb"][own][:, None]
        out[rows] += inside[targets[rows] - own.start, np.arange(len(rows))] - _log_total(inside)
    return out


def _window_slopes(w: Weights, inputs: np.ndarray, targets: np.ndarray, starts: np.ndarray, state: np.ndarray):
    """Gradients of one truncated window (steps x streams), and the state after it."""
    steps, streams = inputs.shape
    x = np.ascontiguousarray(w["x"][inputs].transpose(0, 2, 1))
    before, saved, states = [], [], np.empty((HIDDEN, steps, streams), np.float32)
    for t in range(steps):
        state = state * ~starts[t]
        before.append(state)
        state, kept = _step(w["u"], x[t], state)
        saved.append(kept)
        states[:, t] = state
    slopes = {k: np.zeros(s, np.float32) for k, s in SHAPES.items()}
    h, goal = states.reshape(HIDDEN, -1), targets.ravel()
    width, every = OUTPUTS // CLASSES, np.arange(len(goal))
    kind = goal // width
    error = _softmax(w["c"].T @ h + w["cb"][:, None])
    error[kind, every] -= 1
    slopes["c"], slopes["cb"] = h @ error.T, error.sum(1)
    back = w["c"] @ error
    # Sorted by class, so that each class takes one product with its own words.
    order, present = _by_class(kind)
    sorted_h, inside, inner_back = h[:, order], np.empty((width, len(goal)), np.float32), np.empty_like(h)
    for rows, own in present:
        inside[:, rows] = w["w"][own] @ sorted_h[:, rows] + w["wb"][own][:, None]
    error = _softmax(inside)
    error[(goal - kind * width)[order], every] -= 1
    for rows, own in present:
        slopes["w"][own], slopes["wb"][own] = error[:, rows] @ sorted_h[:, rows].T, error[:, rows].sum(1)
        inner_back[:, rows] = w["w"][own].T @ error[:, rows]
    back[:, order] += inner_back
    back = back.reshape(HIDDEN, steps, streams)
    later = np.zeros((HIDDEN, streams), np.float32)
    inward = np.empty((3 * HIDDEN, steps, streams), np.float32)
    recurrent = np.empty((3 * HIDDEN, streams), np.float32)
    for t in reversed(range(steps)):
        keep, reset, inner, new = saved[t]
        d = back[:, t] + later
        d_new = d * (1 - keep) * (1 - new * new)
        inward[:HIDDEN, t] = recurrent[:HIDDEN] = d * (before[t] - new) * keep * (1 - keep)
        inward[HIDDEN:2 * HIDDEN, t] = recurrent[HIDDEN:2 * HIDDEN] = d_new * inner * reset * (1 - reset)
        inward[2 * HIDDEN:, t] = d_new
        recurrent[2 * HIDDEN:] = d_new * reset
        slopes["u"] += before[t] @ recurrent.T
        later = (d * keep + w["u"] @ recurrent) * ~starts[t]
    flat = inputs.ravel()
    order = np.argsort(flat.astype(np.uint16), kind="stable")
    first = np.flatnonzero(np.diff(flat[order], prepend=-1))
    by_word = np.take(inward.reshape(3 * HIDDEN, -1), order, axis=1)
    slopes["x"][flat[order][first]] = np.add.reduceat(by_word, first, axis=1).T
    return slopes, state


class Trainer:
    """Trains a copy of the weights on outputs that arrive in pieces."""

    def __init__(self, weights: Weights, rate: float = 0.1):
        self.weights = {k: v.copy() for k, v in weights.items()}
        self.squares = {k: np.full(s, 1e-3, np.float32) for k, s in SHAPES.items()}
        self.rate, self.seen = rate, 0
        self.waiting = np.zeros(0, np.int32)

    def learn(self, outputs: np.ndarray, end: int) -> None:
        """Adaptive gradient steps over a run of outputs, cut into parallel streams; what doesn't fill them waits."""
        outputs = np.concatenate([self.waiting, outputs])
        streams = min(STREAMS, max(1, (len(outputs) - 1) // STEPS))
        length = (len(outputs) - 1) // streams
        # The last word used is also what the first one waiting follows.
        self.waiting = outputs[max(0, streams * length):]
        if length < 1:
            return
        inputs = outputs[:streams * length].reshape(streams, length).T
        targets = outputs[1:streams * length + 1].reshape(streams, length).T
        state = np.zeros((HIDDEN, streams), np.float32)
        for t in range(0, length, STEPS):
            window = inputs[t:t + STEPS]
            slopes, state = _window_slopes(self.weights, window, targets[t:t + STEPS], window == end, state)
            for k, slope in slopes.items():
                slope /= window.size ** 0.5
                self.squares[k] += slope ** 2
                self.weights[k] -= self.rate * slope / np.sqrt(self.squares[k])
            self.seen += window.size

    def finish(self, end: int) -> None:
        """Learn what still waits, in ever fewer streams."""
        while len(self.waiting) > 1:
            self.learn(self.waiting[:0], end)


def run_states(w: Weights, inputs: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The state before each token of each text, from the first token to the last."""
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    states = np.empty((len(inputs), HIDDEN), np.float32)
    state = np.zeros((HIDDEN, len(starts)), np.float32)
    running = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    for t, n in enumerate(running):
        at = starts[:n] + t
        state, _ = _step(w["u"], w["x"][inputs[at]].T, state[:, :n])
        states[at] = state.T
    return states


def score_texts(w: Weights, vocabulary: Vocabulary, texts: Sequence[str | None]):
    """Per text sums over its tokens, and the tokens that are not common with their text and number.

    The sums hold log10 of (count + 1) of common words, and the model's log10 probability without
    the share of each rare word among the rare ones.
    """
    tokens, offsets = tokens_of(texts)
    outputs, counts = vocabulary.find(tokens)
    lengths, text_of = np.diff(offsets), np.repeat(np.arange(len(texts)), np.diff(offsets))
    end_output = int(vocabulary.find(np.array([END]))[0][0])
    inputs = np.empty_like(outputs)
    inputs[1:] = outputs[:-1]
    inputs[offsets[:-1]] = end_output
    states = run_states(w, inputs, offsets[:-1], lengths)
    gained = np.concatenate([log_probabilities(w, states[lo:lo + SCORED], outputs[lo:lo + SCORED])
                             for lo in range(0, len(tokens), SCORED)]) / np.log(10)
    known = np.where(counts >= 0, np.log10(np.maximum(counts, 0) + 1.0), 0.0)
    # Common words without an output of their own are rare to the model.
    gained += np.where(outputs == 0, known - np.log10(vocabulary.rare_total()), 0.0)
    sums = pd.DataFrame({"n_tokens": lengths, "n_common": np.bincount(text_of, counts > 0, len(texts)),
                         "common_log": np.bincount(text_of, known, len(texts)),
                         "model_log": np.bincount(text_of, gained, len(texts))})
    rest = counts < 0
    text, word = text_of[rest], tokens[rest].view(np.int64)
    order = np.lexsort((word, text))
    text, word = text[order], word[order]
    first = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(word, prepend=0) != 0))
    return sums, pd.DataFrame({"text": text[first], "word": word[first], "n": np.diff(first, append=len(text))})


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n``: how often each token, as a hash, occurs in the column ``_text``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens, _ = tokens_of(batch["_text"].tolist())
            words, n = np.unique(tokens, return_counts=True)
            yield pd.DataFrame({"word": words.view(np.int64), "n": n})

    return texts.select("_text").mapInPandas(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def in_round(n_words: int, turn: int) -> np.ndarray:
    """Which of so many words a round trains on."""
    return np.arange(n_words) // STRETCH % ROUNDS == turn


def train(texts: DataFrame, vocabulary: Vocabulary) -> Weights:
    """Train in every task on its own texts, average the results, and go on from there."""
    weights = first_weights(vocabulary)
    end = int(vocabulary.find(np.array([END]))[0][0])
    for turn in range(ROUNDS):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            trainer = Trainer(weights)
            for batch in batches:
                texts = batch["_text"].tolist()
                for lo, hi in chunks(texts, PART):
                    tokens, _ = tokens_of(texts[lo:hi])
                    trainer.learn(vocabulary.find(tokens[in_round(len(tokens), turn)])[0], end)
            trainer.finish(end)
            if trainer.seen:
                yield pd.DataFrame({"values": [flatten(trainer.weights)], "seen": [float(trainer.seen)]})

        trained = texts.select("_text").mapInPandas(run, "values array<float>, seen double")
        average = F.sum(F.col("value") * F.col("seen")) / F.sum("seen")
        rows = trained.select("seen", F.posexplode("values").alias("at", "value")).groupBy("at").agg(
            average.alias("value")).toPandas()
        if len(rows):
            weights = unflatten(rows.sort_values("at")["value"].to_numpy())
    return weights


def score(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Rows where ``held_out`` is true teach the model nothing. ``base_score`` is the log10 likelihood
    by word counts alone (one added to each), ``score`` the model's.
    """
    rows = docs.select(F.col(id_col).cast("string").alias("_id"), F.col(text_col).alias("_text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learnt = rows.where(~F.col("held_out"))
    counts = count_words(learnt).checkpoint()
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    common = counts.where(F.col("n") * COMMON >= n_tokens).toPandas()
    vocabulary = Vocabulary.build(common["word"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy(np.int64),
                                  int(n_tokens), int(n_words))
    weights = train(learnt, vocabulary)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Texts of like length together, so that few steps run for only some of them.
            batch = batch.iloc[np.argsort(-batch["_text"].str.len().fillna(0).to_numpy(), kind="stable")]
            for lo, hi in chunks(batch["_text"].tolist(), PART):
                part = batch.iloc[lo:hi].reset_index(drop=True)
                sums, rest = score_texts(weights, vocabulary, part["_text"].tolist())
                row = part["_row"].to_numpy()
                # One line for the document itself; its word is only there to spread these lines.
                own = part[["_row", "_id", "held_out"]].assign(word=row, n=0)
                yield pd.concat([own, sums], axis=1)
                if len(rest):
                    lines = pd.DataFrame({"_row": row[rest["text"]], "word": rest["word"], "n": rest["n"]})
                    yield lines.reindex(columns=[*own.columns, *sums.columns]).astype(
                        {"_id": object, "held_out": object})

    schema = ("_row long, _id string, held_out boolean, word long, n long, n_tokens long, n_common long, "
              "common_log double, model_log double")
    own = ["_id", "held_out", "n_tokens", "n_common", "common_log", "model_log"]
    lines = rows.withColumn("_row", F.monotonically_increasing_id()).mapInPandas(run, schema).select(
        "_row", "word", "n", F.when(F.col("n") == 0, F.struct(*own)).alias("own"))
    rare = counts.where(F.col("n") * COMMON < n_tokens).withColumnRenamed("n", "count")
    # Unknown words have count 0 and add nothing to the sum of logarithms.
    summed = lines.join(rare, "word", "left").groupBy("_row").agg(
        F.max("own").alias("own"), F.sum("n").alias("n_rare"),
        F.sum(F.when(F.col("count").isNotNull(), F.col("n")).otherwise(0)).alias("n_rare_known"),
        F.sum(F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + 1)).alias("rare_log"))
    total = float(np.log10(n_tokens + n_words + 1))
    out = summed.select("own.*", "n_rare_known", "rare_log").select(
        "_id", "held_out", "n_tokens", (F.col("n_common") + F.col("n_rare_known")).alias("n_known"),
        F.lit(int(n_tokens)).cast("long").alias("train_tokens"),
        (F.col("common_log") + F.col("rare_log") - F.col("n_tokens") * total).alias("base_score"),
        (F.col("model_log") + F.col("rare_log")).alias("score"))
    return restore_id(out, docs, id_col)
