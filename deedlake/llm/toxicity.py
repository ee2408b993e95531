"""Toxic spans and document scores from a linear-chain conditional random field.

Only whole documents are labelled. Word features that toxic documents show far more often than
others mark single words, and these labelled words train a two-state chain over each line: word
features weigh for or against the toxic state, transitions make neighbours agree. Forward-backward
gives every word its probability of being toxic. A logistic model, fitted to the document labels,
turns the words' probabilities into the document's score.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedlake.llm.text import drawn

# Bounds of the training sample: documents, their length, and documents that train the chain.
SAMPLE_DOCUMENTS = 4_000
SAMPLE_CHARACTERS = 20_000
CHAIN_DOCUMENTS = 1_000
# A feature marks words if this share of the documents that show it are toxic, and if chance makes so
# clear a majority less likely than exp(-MIN_EVIDENCE).
MIN_SHARE = 0.6
MIN_EVIDENCE = 12.0
# Hashes by which near copies among the training texts are told.
COPY_HASHES = 16
# Smaller feature weights are dropped from the trained chain.
MIN_WEIGHT = 0.1
# Words whose weight a task remembers, and words whose chains are worked through at once.
CACHED_WORDS = 400_000
WORD_BLOCK = 200000
SPAN_PROBABILITY = 0.5

WORD = re.compile(r"\S+")
_MARKS = string.punctuation + "“”„‘’«»–—…¿¡"


def word_features(word: str) -> list[str]:
    """The word without case and outer punctuation, and its first four to seven letters."""
    w = word.lower().strip(_MARKS)
    n = len(w)
    if n > 6:
        return ["=" + w, w[:4], w[:5], w[:6], w[:7]]
    return ["=" + w, *[w[:k] for k in range(4, n + 1)]] if w else []


@dataclass
class ToxicityModel:
    """Feature weights, bias and transitions (clean-toxic, toxic-clean, toxic-toxic) of the chain, and the document model."""

    weights: dict[str, float]
    bias: float
    transitions: tuple[float, float, float]
    document: np.ndarray


def _positions(starts: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """The word at each step of all chains that are that long, longest chains first."""
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0]) if len(lengths) else [], side="left")
    for step, n in enumerate(active):
        yield starts[:n] + step


def marginals(emission: np.ndarray, lengths: np.ndarray, transitions: tuple[float, float, float]) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each word is toxic, and expected number of each transition.

    ``emission`` is the log-odds of every word, chains one after another; ``lengths`` are the chains'
    lengths. Forward and backward values are kept as the toxic state's share over the clean one's.
    """
    lengths = lengths[lengths > 0]
    starts = np.cumsum(lengths) - lengths
    t01, t10, t11 = np.exp(transitions)
    x = np.exp(np.clip(emission, -30, 30))
    ahead, behind = np.empty_like(x), np.ones_like(x)
    steps = list(_positions(starts, lengths))
    previous = None
    for at in steps:
        if previous is None:
            ahead[at] = x[at]
        else:
            r = ahead[previous[:len(at)]]
            ahead[at] = x[at] * (t01 + r * t11) / (1 + r * t10)
        previous = at
    for at, after in zip(steps[-2::-1], steps[:0:-1]):
        g = x[after] * behind[after]
        behind[at[:len(after)]] = (t10 + t11 * g) / (1 + t01 * g)
    odds = ahead * behind
    inner = np.ones(len(x), dtype=bool)
    inner[starts + lengths - 1] = False
    i = np.flatnonzero(inner)
    r, g = ahead[i], x[i + 1] * behind[i + 1]
    pairs = np.stack([t01 * g, r * t10, r * t11 * g])
    return odds / (1 + odds), (pairs / (1 + pairs.sum(axis=0))).sum(axis=1)


def _chains(texts: list[str]) -> tuple[list[str], np.ndarray]:
    """Words of all texts in order, and the number of words in each line."""
    lines = [line.split() for text in texts for line in text.split("\n")]
    return [w for line in lines for w in line], np.array([len(line) for line in lines], dtype=np.int64)


def document_evidence(p: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per document: bias, largest probability, log of the expected toxic words, and their share."""
    rows = np.zeros((len(counts), 4))
    rows[:, 0] = 1
    full = np.flatnonzero(counts)
    if len(full):
        starts = (np.cumsum(counts) - counts)[full]
        total = np.add.reduceat(p, starts)
        rows[full, 1] = np.maximum.reduceat(p, starts)
        rows[full, 2] = np.log1p(total)
        rows[full, 3] = np.sqrt(total / counts[full])
    return rows


def _without_copies(texts: list[str]) -> list[int]:
    """Indexes of ``texts`` without near copies of earlier ones.

    A near copy shares at least half of its smallest shingle hashes, under several orders of the
    hashes, with one earlier text. Words that only a much copied text has would pass for evidence.
    """
    orders = np.random.default_rng(COPY_HASHES).integers(1 << 63, size=COPY_HASHES, dtype=np.uint64) | np.uint64(1)
    kept, first = [], {}
    for i, text in enumerate(texts):
        words = text.split()
        shingles = {" ".join(words[j:j + 3]) for j in range(max(1, len(words) - 2))}
        hashes = np.array([xxhash.xxh64_intdigest(s.encode("utf-8", "replace")) for s in shingles], dtype=np.uint64)
        least = list(enumerate(int((hashes * order).min()) for order in orders))
        shared = Counter(first[key] for key in least if key in first)
        if not shared or max(shared.values()) < COPY_HASHES / 2:
            kept.append(i)
            for key in least:
                first.setdefault(key, i)
    return kept


def _label_features(words: list[set[str]], toxic: np.ndarray) -> set[str]:
    """Features that mark toxic words."""
    known = {w: word_features(w) for w in set().union(*words)}
    with_label, without = Counter(), Counter()
    for found, label in zip(words, toxic):
        (with_label if label else without).update(set(chain.from_iterable(map(known.__getitem__, found))))
    prior = min(max(toxic.mean(), 1e-6), 1 - 1e-6)
    markers = set()
    for feature, n in with_label.items():
        share = n / (n + without[feature])
        clean = (1 - share) * np.log((1 - share) / (1 - prior)) if share < 1 else 0.0
        if share >= max(MIN_SHARE, prior) and (n + without[feature]) * (share * np.log(share / prior) + clean) >= MIN_EVIDENCE:
            markers.add(feature)
    return markers


def _train_chain(texts: list[str], markers: set[str], rounds: int = 40) -> tuple[dict[str, float], float, tuple[float, float, float]]:
    """Fit the chain to words labelled by ``markers``, by gradient steps on its log-likelihood."""
    words, lengths = _chains(texts)
    codes, vocabulary = pd.factorize(np.array(words, dtype=object))
    features = [word_features(w) for w in vocabulary]
    seen = Counter(f for fs in features for f in fs)
    index = {f: i for i, f in enumerate(f for f, n in seen.items() if n >= 2 or f in markers)}
    pairs = np.array([(v, index[f]) for v, fs in enumerate(features) for f in fs if f in index], dtype=np.int64).reshape(-1, 2)
    y = np.array([any(f in markers for f in fs) for fs in features], dtype=float)[codes]
    inner = np.ones(len(y), dtype=bool)
    inner[np.cumsum(lengths[lengths > 0]) - 1] = False
    now, after = y[:-1][inner[:-1]], y[1:][inner[:-1]]
    observed = np.array([((1 - now) * after).sum(), (now * (1 - after)).sum(), (now * after).sum()])
    params = np.zeros(len(index) + 4)
    params[-4] = -3.0
    scale = np.full(len(params), 1e-6)
    for _ in range(rounds):
        emission = np.bincount(pairs[:, 0], params[pairs[:, 1]], minlength=len(vocabulary)) + params[-4]
        p, expected = marginals(emission[codes], lengths, tuple(params[-3:]))
        error = np.bincount(codes, y - p, minlength=len(vocabulary))
        gradient = np.concatenate([
            np.bincount(pairs[:, 1], error[pairs[:, 0]], minlength=len(index)), [error.sum()], observed - expected])
        gradient -= 0.05 * params
        scale += gradient ** 2
        params += 0.5 * gradient / np.sqrt(scale)
    weights = {f: float(params[i]) for f, i in index.items() if abs(params[i]) > MIN_WEIGHT}
    return weights, float(params[-4]), tuple(params[-3:])


def _fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Logistic regression by Newton steps, with a small ridge."""
    w = np.zeros(x.shape[1])
    ridge = 0.1 * np.eye(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
    return w


def train(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Fit chain and document model to ``texts`` with labels 0 or 1; near copies count once."""
    rows = [(texts[i], toxic[i]) for i in _without_copies(texts)]
    rows.sort(key=lambda row: -row[1])
    texts, labels = [t for t, _ in rows], np.array([bool(label) for _, label in rows])
    markers = _label_features([set(t.split()) for t in texts], labels)
    chosen = texts[:CHAIN_DOCUMENTS // 2] + texts[CHAIN_DOCUMENTS // 2:][-(CHAIN_DOCUMENTS // 2):]
    model = ToxicityModel(*_train_chain(chosen, markers), document=np.zeros(4))
    model.document = _fit_logistic(Tagger(model).evidence(texts), labels.astype(float))
    return model


class _WordWeights(dict):
    """Log-odds of each word by the chain's features, worked out when a word first comes up."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.bias, self.weights = model.bias, model.weights

    def __missing__(self, word: str) -> float:
        weights = self.weights
        value = self[word] = self.bias + sum([weights[f] for f in word_features(word) if f in weights])
        return value


class Tagger:
    """Applies a model to batches of texts."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.word_weights = _WordWeights(model)

    def _emission(self, words: list[str]) -> np.ndarray:
        if len(self.word_weights) > CACHED_WORDS:
            self.word_weights.clear()
        return np.fromiter(map(self.word_weights.__getitem__, words), dtype=float, count=len(words))

    def word_probabilities(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Probability of every word, and the number of words of each text."""
        words, lengths = _chains(texts)
        p, _ = marginals(self._emission(words), lengths, self.model.transitions)
        ends = np.cumsum([t.count("\n") + 1 for t in texts])
        upto = np.concatenate([[0], np.cumsum(lengths)])[ends]
        return p, np.diff(upto, prepend=0)

    def _tagged(self, texts: list[str]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
        """Blocks of texts with the probabilities and numbers of their words."""
        block, size = [], 0
        for text in texts:
            block.append(text)
            size += len(text) // 5
            if size >= WORD_BLOCK:
                yield block, *self.word_probabilities(block)
                block, size = [], 0
        if block:
            yield block, *self.word_probabilities(block)

    def _scores(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(evidence @ self.model.document, -30, 30)))

    def evidence(self, texts: list[str]) -> np.ndarray:
        return np.concatenate([np.zeros((0, 4)), *(document_evidence(p, lengths) for _, p, lengths in self._tagged(texts))])

    def scores(self, texts: list[str]) -> np.ndarray:
        return self._scores(self.evidence(texts))

    def judged(self, texts: list[str]) -> Iterator[tuple[float, list[tuple[int, int]]]]:
        """Score and toxic spans of each text."""
        for block, p, lengths in self._tagged(texts):
            parts = np.split(p, np.cumsum(lengths)[:-1])
            yield from zip(self._scores(document_evidence(p, lengths)).tolist(), map(_spans, block, parts))

    def spans(self, text: str) -> list[tuple[int, int]]:
        return _spans(text, self.word_probabilities([text])[0])


def _spans(text: str, p: np.ndarray) -> list[tuple[int, int]]:
    """Start and end (exclusive, in characters) of each run of words that are likelier toxic than not."""
    found: list[tuple[int, int]] = []
    if not (p >= SPAN_PROBABILITY).any():
        return found
    joined = False
    for word, probability in zip(WORD.finditer(text), p):
        if probability < SPAN_PROBABILITY:
            joined = False
        elif joined:
            found[-1] = (found[-1][0], word.end())
        else:
            found.append(word.span())
            joined = True
    return found


def fit(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> ToxicityModel | None:
    """Train on those of ``docs`` (doc_id, text) that a sample of about ``sample_documents`` of ``labels`` (doc_id, toxic) covers.

    Labels are drawn by hash before any text is read; texts of over ``SAMPLE_CHARACTERS`` characters
    are left out. Without any labelled document there is no model.
    """
    known = drawn(labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic"), sample_documents, "doc_id")
    short = docs.where(F.length("text") <= SAMPLE_CHARACTERS).select("doc_id", "text")
    rows = sorted((r["text"], r["toxic"]) for r in short.join(F.broadcast(known), "doc_id").select("text", "toxic").collect())
    return train([t for t, _ in rows], [toxic for _, toxic in rows]) if rows else None


def score(text: Column, model: ToxicityModel | None) -> Column:
    """Probability that ``text`` is toxic. A null text counts as empty; without a model every score is 0."""
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tagger = Tagger(model)
        for texts in batches:
            yield pd.Series(tagger.scores([t or "" for t in texts]), dtype=float)

    return scored(text)


def judge(text: Column, model: ToxicityModel | None) -> Column:
    """:func:`score` and :func:`toxic_spans` of ``text`` in one pass, as a struct of score and spans."""
    spans = "array<struct<start:int,end:int>>"
    if model is None:
        return F.struct(F.lit(0.0).alias("score"), F.array().cast(spans).alias("spans"))

    @F.pandas_udf(f"struct<score:double,spans:{spans}>")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tagger = Tagger(model)
        for texts in batches:
            rows = [(p, [{"start": a, "end": b} for a, b in found]) for p, found in tagger.judged([t or "" for t in texts])]
            yield pd.DataFrame(rows, columns=["score", "spans"])

    return judged(text)


def toxic_spans(text: Column, model: ToxicityModel) -> Column:
    """Offsets of the toxic spans of ``text``: an array of start and end, counted in characters from 0."""

    @F.pandas_udf("array<struct<start:int,end:int>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tagger = Tagger(model)
        for texts in batches:
            yield pd.Series([[{"start": a, "end": b} for a, b in tagger.spans(t or "")] for t in texts], dtype=object)

    return spans(text)


def remove_toxic(docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.5) -> DataFrame:
    """``docs`` whose text scores below ``threshold``; all columns are kept."""
    return docs.where(score(docs["text"], model) < threshold)
