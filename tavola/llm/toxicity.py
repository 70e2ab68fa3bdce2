"""Toxicity scores from confirmed toxic texts and unlabelled ones.

Moderators confirm toxic texts; nobody confirms that a text is harmless. The classifier is
therefore fitted by non-negative positive-unlabelled learning: the loss on harmless text is
estimated as the loss on unlabelled text minus the share that toxic text has in it (its
class prior), and is never allowed to fall below zero, which is where plain
positive-unlabelled fits start to memorise their examples.

A text is seen as its set of distinct words, each with its first letters as further features,
so that inflected forms share what was learnt. The model is one table of hashed weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.functions.tasks import ship_by_value

ship_by_value(__name__)

FEATURE_BITS = 18
PREFIX_LENGTHS = (4, 5, 6)
WORD_MEMO = 500_000

# Letters, digits and all bytes of non-ASCII characters stay; the rest separates words.
_WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))


def distinct_words(text: str | None) -> set[bytes]:
    raw = (text or "").lower().encode("utf-8", "replace")
    return set(raw.translate(_WORD_BYTES).split())


def word_features(word: bytes) -> list[int]:
    """Hashed ids of a word and of its beginnings."""
    letters = word.decode("utf-8", "replace")
    parts = [b"w" + word] + [b"p" + letters[:n].encode() for n in PREFIX_LENGTHS if len(letters) >= n]
    return [crc32(part) & ((1 << FEATURE_BITS) - 1) for part in parts]


def text_features(text: str | None) -> np.ndarray:
    found = {f for word in distinct_words(text) for f in word_features(word)}
    return np.fromiter(sorted(found), dtype=np.int32, count=len(found))


class TextSet:
    """Feature sets of many texts, laid end to end."""

    def __init__(self, features: list[np.ndarray], width: int = 1 << FEATURE_BITS):
        self.ids = np.concatenate([*features, np.empty(0, np.int32)]).astype(np.int64)
        self.row = np.repeat(np.arange(len(features)), [len(f) for f in features])
        self.size, self.width = len(features), width

    def margins(self, theta: np.ndarray) -> np.ndarray:
        """Each text's summed weights; the last entry of ``theta`` is the bias."""
        return np.bincount(self.row, theta[self.ids], self.size) + theta[-1]

    def gradient(self, by_text: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(self.ids, by_text[self.row], self.width), by_text.sum())


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _telling(positive: TextSet, unlabelled: TextSet, min_texts: int, min_z: float) -> np.ndarray:
    """Which features confirmed texts hold clearly more often than unlabelled ones."""
    in_pos = np.bincount(positive.ids, minlength=1 << FEATURE_BITS)
    in_unl = np.bincount(unlabelled.ids, minlength=1 << FEATURE_BITS)
    share = (in_pos + in_unl + 1) / (positive.size + unlabelled.size + 2)
    spread = np.sqrt(share * (1 - share) * (1 / positive.size + 1 / unlabelled.size))
    return (in_pos >= min_texts) & (in_pos / positive.size - in_unl / unlabelled.size >= min_z * spread)


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
        steps: int = 400, rate: float = 0.05, ridge: float = 1e-4,
        min_texts: int = 4, min_z: float = 4.0) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled logistic risk.

    ``prior`` is the share of toxic texts among the unlabelled. Only features that at least
    ``min_texts`` confirmed texts hold, and ``min_z`` standard errors more often than
    unlabelled ones, get a weight. Without confirmed texts every score equals the prior.
    """
    weights = np.zeros(1 << FEATURE_BITS)
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    bias = float(np.log(prior / (1 - prior)))
    if not positive or not unlabelled:
        return weights, bias
    used = _telling(TextSet(positive), TextSet(unlabelled), min_texts, min_z)
    column = np.cumsum(used) - 1
    pos, unl = (TextSet([column[f[used[f]]] for f in fs], int(used.sum())) for fs in (positive, unlabelled))
    theta, first, second = np.append(np.zeros(int(used.sum())), bias), 0.0, 0.0
    for step in range(1, steps + 1):
        at_pos, at_unl = pos.margins(theta), unl.margins(theta)
        p, u = _sigmoid(at_pos), _sigmoid(at_unl)
        harmless_risk = np.logaddexp(0, at_unl).mean() - prior * np.logaddexp(0, at_pos).mean()
        if harmless_risk >= 0:
            by_pos, by_unl = np.full(pos.size, -prior / pos.size), u / unl.size
        else:
            by_pos, by_unl = prior * p / pos.size, -u / unl.size
        slope = pos.gradient(by_pos) + unl.gradient(by_unl) + ridge * np.append(theta[:-1], 0)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta = theta - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    weights[used] = theta[:-1]
    return weights, float(theta[-1])


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the features that count (a few thousand at most), and the bias."""

    weights: dict[int, float]
    bias: float

    def word_weight(self, word: bytes) -> float:
        return sum(self.weights.get(f, 0.0) for f in word_features(word))


def train(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
          max_confirmed: int = 4000, max_unlabelled: int = 8000) -> ToxicityModel:
    """Fit the classifier on the texts of ``docs`` that ``labels`` (doc_id, toxic) confirms.

    ``learn_from`` says which rows of ``labels`` may be used. The class prior is the toxic
    share of all of those. The fit itself takes a fixed-size sample of them, picked by a hash
    of the id: at most ``max_confirmed`` confirmed toxic texts and ``max_unlabelled`` texts
    whose label is ignored. Rows without an id, a label or a text teach nothing.
    """
    usable = labels.select("doc_id", "toxic").where("doc_id is not null and toxic is not null")
    if learn_from is not None:
        usable = usable.where(learn_from)
    prior = usable.agg(F.avg("toxic")).first()[0] or 0.0
    confirmed = usable.where("toxic = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_confirmed)
    any_label = usable.orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(max_unlabelled)
    wanted = (confirmed.select("doc_id", F.lit(True).alias("confirmed"))
              .unionByName(any_label.select("doc_id", F.lit(False).alias("confirmed"))))

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: text_features(text).tobytes())

    examples = (docs.select("doc_id", "text").where("text is not null").join(wanted, "doc_id")
                .select("doc_id", "confirmed", features("text").alias("features"))
                .toPandas().sort_values(["doc_id", "confirmed"]))
    sets = {side: [np.frombuffer(f, np.int32) for f in examples.features[examples.confirmed == side]]
            for side in (True, False)}
    weights, bias = fit(sets[True], sets[False], prior)
    return ToxicityModel({int(i): float(weights[i]) for i in np.flatnonzero(weights)}, bias)


def score(model: ToxicityModel, text: str = "text") -> Column:
    """How likely each whole text is toxic, from 0 to 1. A null text scores as an empty one."""

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[bytes, float] = {}
        for texts in batches:
            margins = []
            for value in texts:
                words = distinct_words(value)
                known.update((w, model.word_weight(w)) for w in words if w not in known)
                margins.append(model.bias + math.fsum(known[w] for w in words))
                if len(known) > WORD_MEMO:
                    known.clear()
            yield pd.Series(_sigmoid(np.array(margins, dtype=float)))

    return toxicity(F.col(text))
