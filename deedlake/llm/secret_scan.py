"""Find secrets in texts: known credential patterns, and strings that a battery of tests finds random.

Long unbroken strings are read in the smallest encoding that holds all their characters. Three tests
measure how a string deviates from uniform noise in that encoding: chi-squared over the alphabet, runs
above and below its middle, and correlation of neighbours. Ordinary writing and noise of the same encoding
and length are simulated to weigh the tests by how well they tell the two apart, and to learn how often
ordinary writing scores as high; a normal tail gives chances too small to simulate. The cut-off for each
encoding and length band is then set over the whole corpus, so that ordinary strings make up at most a given
share of the strings reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedlake.llm.text import stage

# Kinds in the order in which spans that start together are listed.
KINDS = ["assign", "access", "hex", "random"]
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# A run of hexadecimal digits is matched whole, so its least length can stand in the pattern.
_HEX = re.compile(r"[0-9a-f]{16,}")
_STRING = re.compile(r"[A-Za-z0-9+/_-]{20,}")
# Parts of strings that mix the signs of two encodings, as paths do.
_PARTS = [re.compile(p) for p in (r"[^/]{20,}", r"[^/+]{20,}", r"[^_-]{20,}")]
MIN_ASSIGNED = 12
MIN_ACCESS = 18

_LOWER, _UPPER, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
# Alphabets from small to large; decimal numbers are no secrets.
ENCODINGS = {
    "hex": _DIGITS + "abcdef", "HEX": _DIGITS + "ABCDEF", "base32": _UPPER + "234567", "base36": _DIGITS + _LOWER,
    "base62": _DIGITS + _UPPER + _LOWER, "base64": _UPPER + _LOWER + _DIGITS + "+/", "base64url": _UPPER + _LOWER + _DIGITS + "-_",
}
# Frequencies of the letters a to z in English text, in percent.
LETTER_PERCENT = [8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4, 6.7, 7.5, 1.9, 0.095, 6.0, 6.3, 9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.074]
LENGTHS = (20, 24, 32, 40, 48, 64, 96, 128)
SIMULATED = 4_000
# Shares of the simulated ordinary strings, those most like noise, at which the normal tail is fixed.
TAIL = (0.1, 0.01)
# Chances at which cut-offs are considered, and the accepted share of ordinary strings among those reported.
LEVELS = (1e-9, 1e-8, 1e-7, 1e-6, 1e-5, 1e-4, 0.0005, 0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1)
FALSE_SHARE = 0.05
SPAN_TYPE = "array<struct<start:int,kind:int,end:int,family:int,level:int>>"


def deviations(symbols: np.ndarray, size: int) -> np.ndarray:
    """For each row of symbols (0 to size - 1): how the three tests deviate from what noise gives, in standard deviations."""
    n = symbols.shape[1]
    counts = np.zeros((len(symbols), size))
    np.add.at(counts, (np.arange(len(symbols))[:, None], symbols), 1)
    chi = ((counts - n / size) ** 2).sum(axis=1) * size / n
    high = symbols >= size // 2
    runs = (high[:, 1:] != high[:, :-1]).sum(axis=1)
    x = symbols - (size - 1) / 2
    serial = (x[:, 1:] * x[:, :-1]).sum(axis=1)
    return np.stack([(chi - (size - 1)) / np.sqrt(2 * (size - 1)), (runs - (n - 1) / 2) / np.sqrt((n - 1) / 4),
                     serial / ((size * size - 1) / 12 * np.sqrt(n - 1))], axis=1)


def ordinary_symbols(encoding: str, length: int, rows: int = SIMULATED) -> np.ndarray:
    """Simulated ordinary strings: words by letter frequency, joined and numbered as in names."""
    alphabet = ENCODINGS[encoding]
    rng = np.random.default_rng([len(alphabet), length])
    percent = np.array(LETTER_PERCENT)
    letters = rng.choice(26, (rows, length), p=percent / percent.sum())
    text = np.array(list(_LOWER))[letters]
    starts = rng.random((rows, length)) < 1 / 6
    text = np.where(starts, np.char.upper(text), text)
    text = np.where(np.roll(starts, -1, axis=1) & (rng.random((rows, length)) < 0.3), alphabet[-1], text)
    text = np.where((rng.random((rows, 1)) < 0.3) & (np.arange(length) >= length - 4), rng.choice(list(_DIGITS), (rows, length)), text)
    position = {c: i for i, c in enumerate(alphabet)}
    for c in _LOWER + _UPPER:  # encodings with one case, or few letters, hold names of what letters they have
        position.setdefault(c, position.get(c.swapcase(), ord(c) % 6 + 10 if len(alphabet) == 16 else 0))
    for c in _DIGITS:
        position.setdefault(c, len(alphabet) - 1)
    return np.vectorize(position.__getitem__)(text)


@cache
def joint_test(encoding: str, length: int) -> tuple[np.ndarray, NormalDist]:
    """Weights of the three tests in one score (high for noise), and the tail of that score among ordinary strings.

    The weights are those of Fisher's linear discriminant.
    """
    size = len(ENCODINGS[encoding])
    ordinary = deviations(ordinary_symbols(encoding, length), size)
    noise = deviations(np.random.default_rng([size, length, 1]).integers(0, size, (SIMULATED, length)), size)
    weights = np.linalg.solve(np.cov(noise.T) + np.cov(ordinary.T), noise.mean(axis=0) - ordinary.mean(axis=0))
    near, far = np.quantile(ordinary @ weights, [1 - share for share in TAIL])
    at_near, at_far = (NormalDist().inv_cdf(1 - share) for share in TAIL)
    deviation = (far - near) / (at_far - at_near)
    return weights, NormalDist(near - deviation * at_near, deviation)


def ordinary_chance(encoding: str, length: int, string: str) -> float:
    """Chance that an ordinary string of ``length`` scores as high in the joint test as ``string``."""
    weights, tail = joint_test(encoding, length)
    alphabet = ENCODINGS[encoding]
    score = (deviations(np.array([[alphabet.index(c) for c in string]]), len(alphabet)) @ weights)[0]
    return tail.cdf(2 * tail.mean - score)


def judge_string(string: str) -> tuple[int, int] | None:
    """Family (encoding and length band) of ``string`` and the index in ``LEVELS`` of its chance among ordinary strings."""
    characters = set(string)
    if characters <= set(_DIGITS):
        return None
    for number, (encoding, alphabet) in enumerate(ENCODINGS.items()):
        if characters <= set(alphabet):
            band = max(i for i, n in enumerate(LENGTHS) if n <= len(string))
            # Longer strings differ more from noise if they are ordinary, so the band's shortest length errs to caution.
            level = int(np.searchsorted(LEVELS, ordinary_chance(encoding, LENGTHS[band], string)))
            return (number * len(LENGTHS) + band, level) if level < len(LEVELS) else None
    return None


def judge_parts(string: str) -> list[tuple[int, int, int, int]]:
    """Start, end, family and level of ``string``, or of its parts if no encoding holds all its characters.

    Of parts that overlap, the one least likely to be ordinary counts, then the one cut at slashes.
    """
    mixed = not set("+/").isdisjoint(string) and not set("_-").isdisjoint(string)
    spans = dict.fromkeys(m.span() for p in _PARTS for m in p.finditer(string)) if mixed else [(0, len(string))]
    judged = [(a, b, *found) for a, b in spans if (found := judge_string(string[a:b]))]
    chosen = []
    for part in sorted(judged, key=lambda p: p[3]):
        if all(part[1] <= a or b <= part[0] for a, b, _, _ in chosen):
            chosen.append(part)
    return chosen


def text_spans(text: str) -> list[tuple[int, int, int, int, int]]:
    """Spans of ``text``: start, kind, end, and for random strings family and level (else -1), in order."""
    found = []
    lowered = text.lower()
    if any(k in lowered for k in _KEYWORDS):
        found += [(m.start(), 0, m.end(), -1, -1) for m in _ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found += [(m.start(), 1, m.end(), -1, -1) for m in _ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [(m.start(), 2, m.end(), -1, -1) for m in _HEX.finditer(text)]
    known, following, reached = sorted(found), 0, 0
    for m in _STRING.finditer(text):
        # Both come in order, so the known spans that start before this string ends have been met or come next.
        while following < len(known) and known[following][0] < m.end():
            reached = max(reached, known[following][2])
            following += 1
        if reached <= m.start():
            found += [(m.start() + a, 3, m.start() + b, *judged) for a, b, *judged in judge_parts(m[0])]
    return sorted(found)


def _spans(text: Column) -> Column:
    @F.pandas_udf(SPAN_TYPE)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("start", "kind", "end", "family", "level")
        for texts in batches:
            yield pd.Series([[dict(zip(names, s)) for s in text_spans(t or "")] for t in texts], dtype=object)

    return spans(text)


def cut_offs(judged: DataFrame, false_share: float = FALSE_SHARE) -> dict[int, int]:
    """For each family the highest level whose expected ordinary strings stay within ``false_share`` of those reported.

    ``judged`` has family and level of every string that came close to noise. Ordinary strings spread
    evenly over chances, so those between the last two levels, which secrets hardly reach, and one more for
    caution tell how many there are.
    """
    counts: dict[int, list[int]] = {}
    for row in judged.groupBy("family", "level").count().collect():
        counts.setdefault(row["family"], [0] * len(LEVELS))[row["level"]] = row["count"]
    chosen = {}
    for family, numbers in counts.items():
        upto = np.cumsum(numbers)
        ordinary = (numbers[-1] + 1) / (LEVELS[-1] - LEVELS[-2])
        fits = [i for i, n in enumerate(upto) if n and ordinary * LEVELS[i] <= false_share * n]
        if fits:
            chosen[family] = max(fits)
    return chosen


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """``docs`` (doc_id, text) with ``spans``: an array of kind, start and end (exclusive) in characters, in order.

    A null text counts as empty. Strings that a known pattern covers are not tested for randomness.
    """
    found = stage(docs.select("doc_id", _spans(F.col("text")).alias("found")), "secret-candidates")
    judged = found.select(F.explode("found").alias("s")).where("s.level >= 0").select("s.family", "s.level")
    cuts = cut_offs(judged, false_share)
    allowed = F.array(*(F.lit(cuts.get(f, -1)) for f in range(len(ENCODINGS) * len(LENGTHS))))
    kept = F.filter("found", lambda s: (s["level"] < 0) | (s["level"] <= F.get(allowed, s["family"])))
    kinds = F.array(*map(F.lit, KINDS))
    return found.select("doc_id", F.transform(kept, lambda s: F.struct(
        F.get(kinds, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
