"""Secrets in texts: fixed patterns, and character models for keys without a label.

Two Markov models over pairs of characters are trained from labelled strings: one on random
keys in their usual encodings, one on identifiers as programs build them from the words of
the corpus itself, counted over all documents. A long unbroken string counts as a secret when
the first explains it better than the second by more than the odds against random strings.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureline.llm.batches import slices, text_bytes
from featureline.llm.spans import Span, apart_from, find_spans

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: Ordinary strings for each random one; a string must beat these odds.
ODDS = 1e6
#: Random strings that the first model is trained on.
RANDOM_STRINGS = 5_000
#: Share of the probability that goes to all characters alike.
SMOOTHING = 0.01

PLACE = np.zeros(128, np.int64)
PLACE[[ord(c) for c in SYMBOLS]] = np.arange(len(SYMBOLS))


def places(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of neighbouring symbols of all strings, and the string each pair is from."""
    symbols = PLACE[np.frombuffer("".join(strings).encode("ascii"), np.uint8)]
    owner = np.repeat(np.arange(len(strings)), [len(s) for s in strings])
    inside = owner[1:] == owner[:-1]
    return (symbols[:-1] * len(SYMBOLS) + symbols[1:])[inside], owner[1:][inside]


@dataclass
class RandomnessModel:
    """Log-likelihood ratio of random against ordinary for each pair of characters."""

    ratio: np.ndarray

    def scores(self, strings: list[str]) -> np.ndarray:
        if not strings:
            return np.zeros(0)
        pairs, owner = places(strings)
        return np.bincount(owner, self.ratio[pairs], len(strings))

    def is_random(self, strings: list[str]) -> np.ndarray:
        return self.scores(strings) > np.log(ODDS)


def random_strings(count: int = RANDOM_STRINGS) -> list[str]:
    """Keys as programs write them: digests in hexadecimal, base64, capitals and letters with digits."""
    strings = []
    for i in range(count):
        digest = hashlib.sha256(str(i).encode()).digest()
        packed = base64.b64encode(digest).decode().rstrip("=")
        bare = re.sub("[+/]", "", packed)
        strings.append((digest.hex()[:40], packed, bare.upper(), bare)[i % 4])
    return strings


def identifier_pairs(raw: np.ndarray) -> np.ndarray:
    """Counts of neighbouring characters in identifiers made of a text's words, in their order.

    Words of letters and numbers of up to four digits are joined in turn by an underscore, a
    hyphen, a slash and a capital letter.
    """
    digit = (raw >= 48) & (raw <= 57)
    inside = digit | ((raw | 32) >= 97) & ((raw | 32) <= 122)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    start, end = edges[::2], edges[1::2]
    digits = np.append(0, np.cumsum(digit))
    digits = digits[end] - digits[start]
    good = (digits == 0) | (digits == end - start) & (digits <= 4)
    start, end = start[good], end[good]
    symbol = PLACE[raw & 127]
    within = np.zeros(len(raw) + 1, np.int64)
    within[start] += 1
    within[end - 1] -= 1
    left = np.flatnonzero(np.cumsum(within[:-1]) > 0)
    pairs = [symbol[left] * len(SYMBOLS) + symbol[left + 1]]
    last, first = symbol[end[:-1] - 1], symbol[start[1:]]
    for i, joint in enumerate("_-/"):
        place = PLACE[ord(joint)]
        pairs += [last[i::4] * len(SYMBOLS) + place, place * len(SYMBOLS) + first[i::4]]
    capital = np.where(raw[start[1:]] >= 97, raw[start[1:]] - 32, raw[start[1:]])
    pairs.append(last[3::4] * len(SYMBOLS) + PLACE[capital[3::4]])
    return np.bincount(np.concatenate(pairs), minlength=len(SYMBOLS) ** 2)


def count_identifiers(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """``identifier_pairs`` over all documents, one row per pair of characters in Spark."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(SYMBOLS) ** 2, np.int64)
        for part in slices(batches, 4_000_000):
            total += identifier_pairs(text_bytes(part.column(1))[0])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["pair", "n"])

    texts = docs.select(F.lit(0), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    result = np.zeros(len(SYMBOLS) ** 2)
    for pair, n in texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        result[pair] = n
    return result


def log_chances(counts: np.ndarray) -> np.ndarray:
    """Logarithm of the chance of each character after each other one."""
    table = counts.reshape(len(SYMBOLS), -1)
    seen = table / np.maximum(table.sum(1, keepdims=True), 1)
    return np.log((1 - SMOOTHING) * seen + SMOOTHING / len(SYMBOLS)).ravel()


def learn(docs: DataFrame, text_col: str = "text") -> RandomnessModel:
    """Train on random keys and on the identifiers of ``docs``; an empty table knows no identifiers."""
    ordinary = count_identifiers(docs, text_col).reshape(len(SYMBOLS), -1)
    # Constants are written in capitals, a tenth as often.
    upper = PLACE[[ord(c.upper()) for c in SYMBOLS]]
    np.add.at(ordinary, (upper[:, None], upper[None, :]), ordinary / 10)
    random = np.bincount(places(random_strings())[0], minlength=len(SYMBOLS) ** 2)
    return RandomnessModel(log_chances(random) - log_chances(ordinary))


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, each kind from left to right without overlaps."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span(), True) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span(), True) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [("hex", *m.span(), True) for m in HEX.finditer(text)]


def secret_spans(docs: DataFrame, model: RandomnessModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id and ``spans`` (kind, start, end, base), in code points.

    Spans with ``base`` come from the fixed patterns and are all kept; the character models
    add ``random`` spans that touch none of them. Null and empty texts have no spans;
    repeated rows and null identifiers are searched like any other row.
    """

    def finder(texts: list[str]) -> list[list[Span]]:
        result, added = [pattern_spans(text) for text in texts], [[] for _ in texts]
        candidates = [(i, *m.span()) for i, text in enumerate(texts) for m in CANDIDATE.finditer(text)]
        random = model.is_random([texts[i][a:b] for i, a, b in candidates])
        for (i, a, b), yes in zip(candidates, random):
            if yes:
                added[i].append(("random", a, b, False))
        return [base + apart_from(more, base) for base, more in zip(result, added)]

    return find_spans(docs, finder, KINDS, id_col, text_col)
