"""Toxic spans found by a linear-chain conditional random field.

Every word is in one of two states, clean or toxic.  A word's evidence is the summed
weight of itself and its beginnings; transitions between the states of neighbours make
up the chain.  Word labels for training come from document labels: a word is toxic where
it stands in a toxic document and itself, or one of its beginnings, is found almost only
in such documents.  Forward-backward marginals give the offending spans and the
document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .samples import labelled_sample
from .word_arrays import Words, pieces, shingles, split_words

PREFIXES = (4, 5, 6, 7)


def _features(words: Words) -> list[np.ndarray]:
    """Hashes of each whole word and of its first bytes."""
    return [words.hashes(), *(words.hashes(p) + np.uint64(p) for p in PREFIXES)]


def chain_messages(evidence: np.ndarray, bounds: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages, as log odds of toxic against clean, for every word.

    ``moves`` are the log potentials of clean-toxic, toxic-clean and toxic-toxic; that of
    clean-clean is 0.  All chains advance together, the longest first, one word at a time.
    """
    enter, leave, stay = moves
    forward, backward = evidence.copy(), np.zeros(len(evidence))
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    lengths, starts, stops = lengths[order], bounds[:-1][order], bounds[1:][order]
    for t in range(1, int(lengths.max(initial=0))):
        n = int(np.searchsorted(-lengths, -t, "left"))  # chains of more than t words
        at, back = starts[:n] + t, stops[:n] - 1 - t
        before = forward[at - 1]
        forward[at] += np.logaddexp(stay + before, enter) - np.logaddexp(leave + before, 0.0)
        after = evidence[back + 1] + backward[back + 1]
        backward[back] = np.logaddexp(stay + after, leave) - np.logaddexp(enter + after, 0.0)
    return forward, backward


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class SpanModel:
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    bias: float  # evidence of a word without any of the features
    moves: np.ndarray

    def __post_init__(self):
        self._maybe = np.zeros(1 << 20, bool)  # by leading bits, to look up few hashes
        self._maybe[self.features >> np.uint64(44)] = True

    def known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are features, and their feature numbers."""
        at = np.flatnonzero(self._maybe[hashes >> np.uint64(44)])
        number = np.searchsorted(self.features, hashes[at])
        found = self.features[np.minimum(number, len(self.features) - 1)] == hashes[at] if len(self.features) else at < 0
        return at[found], number[found]

    def marginals(self, words: Words) -> np.ndarray:
        """The probability of each word to be toxic, given its whole text."""
        evidence = np.full(len(words.starts), self.bias)
        for hashes in _features(words):
            at, number = self.known(hashes)
            evidence[at] += self.weights[number]
        forward, backward = chain_messages(evidence, words.bounds, self.moves)
        return _sigmoid(forward + backward)


def _unlike(texts: list[str]) -> list[int]:
    """Numbers of texts without near copies: no two share a smallest shingle hash."""
    words = split_words(pa.array(texts, pa.large_string()))
    hashes, bounds = shingles(words.hashes(), words.bounds, 5)
    seen, kept = set(), []
    for i in range(len(texts)):
        own = hashes[bounds[i] : bounds[i + 1]]
        if len(own):
            least = {int(own.min()), int((own * np.uint64(0x9E3779B97F4A7C15)).min()) ^ 1, int((~own).min()) ^ 2}
            if not least & seen:
                kept.append(i)
            seen |= least
    return kept


def fit_spans(texts: list[str], toxic: np.ndarray, steps: int = 60, piece: int = 32,
              most_pieces: int = 8000) -> SpanModel:
    """Train on labelled documents; without toxic ones every word comes out clean.

    Copies are left out first, as their words would all seem tied to the label.  A word or
    beginning becomes a feature with at least 5 toxic documents and a rate 20 times that of
    clean ones.  The chain is trained on pieces of texts, half of them with toxic words.
    """
    kept = _unlike(texts)
    toxic = np.asarray(toxic, bool)[kept]
    words = split_words(pa.array([texts[i] for i in kept], pa.large_string()))
    hashes = _features(words)
    document = np.repeat(np.arange(len(toxic)), np.diff(words.bounds))
    chosen = []
    for own in hashes:
        order = np.lexsort((document, own))
        value, of = own[order], document[order]
        new = np.append(True, (value[1:] != value[:-1]) | (of[1:] != of[:-1]))[: len(value)]
        value, of = value[new], of[new]
        start = np.flatnonzero(np.append(True, value[1:] != value[:-1])[: len(value)])
        if len(start):
            n_toxic = np.add.reduceat(toxic[of].astype(int), start)
            n_clean = np.add.reduceat((~toxic[of]).astype(int), start)
            chosen.append(value[start][(n_toxic >= 5) & (
                n_toxic / max(1, toxic.sum()) > 20 * (n_clean + 0.5) / max(1, (~toxic).sum()))])
    features = np.unique(np.concatenate([np.zeros(0, np.uint64), *chosen]))
    model = SpanModel(features, np.zeros(len(features)), -6.0, np.array([-3.0, -1.0, -3.0]))
    if not len(features):
        model.bias = -20.0
        return model

    found = [model.known(own) for own in hashes]
    label = np.zeros(len(document), bool)
    for at, _ in found:
        label[at] = toxic[document[at]]
    cuts = np.unique(np.concatenate([words.bounds, np.arange(0, len(label), piece)]))
    marked = np.add.reduceat(label.astype(int), cuts[:-1]) > 0
    draw = np.random.default_rng(7)
    used = np.sort(np.concatenate([draw.permutation(np.flatnonzero(marked == side))[: most_pieces // 2]
                                   for side in (True, False)]))
    lengths = np.diff(cuts)[used]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    taken = np.repeat(cuts[used] - bounds[:-1], lengths) + np.arange(bounds[-1])
    place = np.full(len(label), -1)
    place[taken] = np.arange(len(taken))
    at = np.concatenate([place[a] for a, _ in found])
    number = np.concatenate([n for _, n in found])[at >= 0]
    at, label, n = at[at >= 0], label[taken], len(taken)
    linked = np.ones(n, bool)
    linked[bounds[:-1]] = False
    pairs = np.flatnonzero(linked)
    a, b = label[pairs - 1], label[pairs]
    observed = np.array([(~a & b).sum(), (a & ~b).sum(), (a & b).sum()])

    theta = np.concatenate([model.weights, [model.bias], model.moves])
    momentum, square = np.zeros(len(theta)), np.zeros(len(theta))
    for step in range(1, steps + 1):  # gradient descent with adaptive steps
        moves = theta[-3:]
        evidence = theta[-4] + np.bincount(at, theta[number], n)
        forward, backward = chain_messages(evidence, bounds, moves)
        wrong = _sigmoid(forward + backward) - label
        before, after = forward[pairs - 1], (evidence + backward)[pairs]
        joint = np.exp(-np.logaddexp(np.logaddexp(0, moves[0] + after), before + np.logaddexp(moves[1], moves[2] + after)))
        expected = [(joint * np.exp(x)).sum() for x in (moves[0] + after, moves[1] + before, moves[2] + before + after)]
        gradient = np.concatenate([np.bincount(number, wrong[at], len(features)), [wrong.sum()], expected - observed]) / n
        gradient += 1e-5 * theta
        momentum = 0.9 * momentum + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        theta = theta - 0.3 * (momentum / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return SpanModel(features, theta[:-4], float(theta[-4]), theta[-3:])


def train_spans(docs: DataFrame, labels: DataFrame, most_toxic: int = 1500, most_clean: int = 3000,
                label: str = "toxic", key: str = "doc_id", text: str = "text") -> SpanModel:
    """Fit on a bounded sample of labelled documents."""
    sample = labelled_sample(docs, labels, label, {1: most_toxic, 0: most_clean}, key, text)
    found = sample.where("text is not null").select(key, "label", "text").toArrow().sort_by([(key, "ascending")])
    return fit_spans(found.column("text").to_pylist(), np.asarray(found.column("label")) == 1)


def tag_toxic_spans(docs: DataFrame, model: SpanModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score all documents: ``key``, score (0 to 1), spans.

    ``spans`` holds start and end (code points, end exclusive) of every word that is toxic
    with probability 0.5 or more.  The score is the probability that one of these words is
    toxic, or without any the largest probability of a word; 0 for texts without words.
    """
    source = docs.select(key, docs[text].alias("text"))
    schema = f"`{key}` {source.schema[key].dataType.simpleString()}, score double, spans array<struct<start:int,end:int>>"

    def tagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, most_bytes=1 << 21):
                words = split_words(part.column("text"))
                p = model.marginals(words)
                points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
                score, spans = np.zeros(len(part)), [[] for _ in range(len(part))]
                full = np.flatnonzero(np.diff(words.bounds))
                if len(full):
                    score[full] = np.maximum.reduceat(p, words.bounds[full])
                hits = np.flatnonzero(p >= 0.5)
                of = np.searchsorted(words.bounds, hits, "right") - 1
                score[np.unique(of)] = 1 - np.exp(np.bincount(of, np.log1p(-p[hits]), len(part))[np.unique(of)])
                begin = points[words.starts[hits]] - points[words.text_ends[of]]
                end = points[words.starts[hits] + words.lengths[hits]] - points[words.text_ends[of]]
                for i, a, b in zip(of.tolist(), begin.tolist(), end.tolist()):
                    spans[i].append({"start": a, "end": b})
                yield pa.RecordBatch.from_arrays(
                    [part.column(key), pa.array(score), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                    names=[key, "score", "spans"])

    return source.mapInArrow(tagged, schema)
