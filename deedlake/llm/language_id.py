"""Language identification with a small byte convolutional network.

Texts are cut into windows of fixed length. Filters two, three and four bytes wide slide over each
window, the strongest response of each filter is kept, and a softmax turns these into language
probabilities, which are averaged over the whole text. The network is trained in numpy. When it is
applied, the filters' weights are laid out by byte pairs, so that a filter costs one or two table
reads at each byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedlake.llm.text import drawn

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
# Bytes are reduced to the most frequent ones of the training texts; all others are symbol 0.
SYMBOLS = 64
# Bounds of the training sample: documents, their length, and windows of each.
SAMPLE_DOCUMENTS = 4_000
SAMPLE_CHARACTERS = 20_000
SAMPLE_WINDOWS = 3
UNKNOWN = "und"
# Windows whose responses are held at once.
WINDOW_BLOCK = 128


@dataclass
class LanguageModel:
    """Languages, the byte-to-symbol table, filter weights by (width, offset, symbol) and the output layer."""

    languages: list[str]
    symbols: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


def text_windows(text: str, symbols: np.ndarray) -> np.ndarray:
    """The whole text as rows of ``WINDOW`` symbols, the last one filled up with zeros."""
    codes = symbols[np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)]
    rows = np.zeros((max(1, -(-len(codes) // WINDOW)), WINDOW), dtype=np.int64)
    rows.reshape(-1)[:len(codes)] = codes
    return rows


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], languages: list[str], epochs: int = 3, seed: int = 7) -> LanguageModel:
    """Fit the network to ``texts`` with Adam; each step takes 64 windows."""
    rng = np.random.default_rng(seed)
    counts = sum((np.bincount(np.frombuffer(t.encode("utf-8", "replace").lower(), np.uint8), minlength=256) for t in texts), np.zeros(256, int))
    symbols = np.zeros(256, dtype=np.int64)
    frequent = np.argsort(-counts, kind="stable")[:SYMBOLS - 1]
    symbols[frequent] = np.arange(1, SYMBOLS)
    symbols[65:91] = symbols[97:123]
    names = sorted(set(languages))
    rows, wanted = [], []
    for text, language in zip(texts, languages):
        windows = text_windows(text, symbols)
        picked = windows[np.linspace(0, len(windows) - 1, min(SAMPLE_WINDOWS, len(windows))).astype(int)]
        rows.append(picked)
        wanted += [names.index(language)] * len(picked)
    x, y = np.concatenate(rows), np.array(wanted)

    params = [rng.normal(0, 0.3, (w, SYMBOLS, FILTERS)) for w in WIDTHS]
    params += [np.zeros(FILTERS * len(WIDTHS)), rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(names))), np.zeros(len(names))]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(max(epochs, min(200, 20_000 // max(1, len(x))))):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 64):
            batch = order[at:at + 64]
            xb, yb = x[batch], y[batch]
            best, peaks = [], []
            for width, table in zip(WIDTHS, params):
                response = sum(table[j][xb[:, j:WINDOW - width + 1 + j]] for j in range(width))
                peaks.append(response.argmax(axis=1))
                best.append(np.take_along_axis(response, peaks[-1][:, None], axis=1)[:, 0])
            raw = np.concatenate(best, axis=1) + params[3]
            hidden = np.maximum(raw, 0)
            error = _softmax(hidden @ params[4] + params[5])
            error[np.arange(len(yb)), yb] -= 1
            error /= len(yb)
            back = (error @ params[4].T) * (raw > 0)
            grads = []
            for k, (width, table) in enumerate(zip(WIDTHS, params)):
                g, own = np.zeros_like(table), back[:, k * FILTERS:(k + 1) * FILTERS]
                for j in range(width):
                    np.add.at(g[j], (np.take_along_axis(xb, peaks[k] + j, axis=1), np.arange(FILTERS)), own)
                grads.append(g)
            grads += [back.sum(axis=0), hidden.T @ error + 1e-4 * params[4], error.sum(axis=0)]
            step += 1
            for p, g, (m, v) in zip(params, grads, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return LanguageModel(names, symbols, [p.astype(np.float32) for p in params[:3]], *(p.astype(np.float32) for p in params[3:]))


class Predictor:
    """Applies a model to batches of texts."""

    def __init__(self, model: LanguageModel):
        self.model = model
        two, three, four = model.filters
        pair = lambda table, j: (table[j][:, None] + table[j + 1][None]).reshape(-1, FILTERS)
        self.pairs = [pair(two, 0), pair(three, 0), pair(four, 0)]
        self.third, self.last_pairs = three[2], pair(four, 2)

    def window_probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Language probabilities of each window; positions come first, so that maxima run over whole rows."""
        at = np.ascontiguousarray(rows.T)
        pairs = at[:-1] * SYMBOLS + at[1:]
        two = self.pairs[0].take(pairs, axis=0)
        three = self.pairs[1].take(pairs[:-1], axis=0)
        three += self.third.take(at[2:], axis=0)
        four = self.pairs[2].take(pairs[:-2], axis=0)
        four += self.last_pairs.take(pairs[2:], axis=0)
        best = np.concatenate([two.max(axis=0), three.max(axis=0), four.max(axis=0)], axis=1)
        return _softmax(np.maximum(best + self.model.bias, 0) @ self.model.out + self.model.out_bias)

    def predict(self, text: str) -> tuple[str, float]:
        """Language and its mean probability over the text's windows, weighted by their filled length."""
        rows = text_windows(text, self.model.symbols)
        total = np.zeros(len(self.model.languages))
        for at in range(0, len(rows), WINDOW_BLOCK):
            block = rows[at:at + WINDOW_BLOCK]
            total += (block > 0).sum(axis=1) @ self.window_probabilities(block) + 1e-9
        total /= total.sum()
        return self.model.languages[int(total.argmax())], float(total.max())


def fit(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel | None:
    """Train on about ``sample_documents`` of the documents (doc_id, text, lang) with a language and a letter.

    The sample is drawn by hash from texts of up to ``SAMPLE_CHARACTERS`` characters. Without any
    such document there is no model.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & (F.length("text") <= SAMPLE_CHARACTERS))
    rows = sorted((r["text"], r["lang"]) for r in drawn(usable, sample_documents, "doc_id", "text").select("text", "lang").collect())
    return train([t for t, _ in rows], [language for _, language in rows]) if rows else None


def identify(text: Column, model: LanguageModel | None) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1); ``und`` with score 0 for a null text or one without letters."""
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return nothing

    @F.pandas_udf("struct<lang:string,score:double>")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        predictor = Predictor(model)
        for texts in batches:
            yield pd.DataFrame([predictor.predict(t or "") for t in texts], columns=["lang", "score"])

    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predicted(text)).otherwise(nothing)
