"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term, the machine gives each term a short vector;
products of vectors score pairs of terms that are harmful together only. It is
trained in numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tickwise.llm.blocks import LOWER, WORD, map_texts, prefix_sums, span_hashes, word_spans
from tickwise.llm.sampling import sample_by_label

SAMPLE_PER_LABEL = 3000
TERMS = 4096
STEM_BYTES = 5
_BITS = 20


def hashed_terms(text: bytes | None) -> np.ndarray:
    """Sorted buckets of the distinct lower-cased words of a text and of their first bytes."""
    data = np.frombuffer((text or b"").translate(LOWER), np.uint8)
    starts, ends = word_spans(data, WORD)
    sums = prefix_sums(data)
    words = span_hashes(sums, starts, ends) >> np.uint64(65 - _BITS)
    stems = span_hashes(sums, starts, np.minimum(ends, starts + STEM_BYTES)) >> np.uint64(65 - _BITS)
    return np.unique(np.concatenate([words, stems + np.uint64(1 << _BITS - 1)])).astype(np.uint32)


@dataclass
class FactorizationMachine:
    """Bias, weights and vectors of the terms in ``terms`` (sorted buckets)."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, text: bytes | None) -> float:
        """Probability that the text is toxic."""
        there = self.terms.searchsorted(own := hashed_terms(text))
        there = there[self.terms.take(there, mode="clip") == own] if len(self.terms) else there[:0]
        v = self.vectors[there]
        y = self.bias + self.weights[there].sum() + 0.5 * (v.sum(axis=0) ** 2 - (v**2).sum(axis=0)).sum()
        return float(1 / (1 + np.exp(-np.clip(y, -40, 40))))


def presence(docs: list[np.ndarray], terms: np.ndarray) -> np.ndarray:
    """A row for each document, with 1 for each of the sorted ``terms`` that it has."""
    x = np.zeros((len(docs), len(terms)), np.float32)
    for i, d in enumerate(docs):
        x[i, np.isin(terms, d, assume_unique=True)] = 1
    return x


def telling_terms(docs: list[np.ndarray], y: np.ndarray, terms: int, least_chi_square: float, least_pair_effect: float) -> np.ndarray:
    """Sorted terms that tell the labels apart, alone or in pairs.

    Up to ``terms`` are chosen for themselves, by chi-square. Of the ``terms``
    that most documents have, those are added that stand out in a pair: the
    label goes with having both or neither (1: always, 0: never) by more than
    ``least_pair_effect``. A weaker pair of terms that are harmless alone isn't learned.
    """
    toxic, other = (np.bincount(np.concatenate([d for d, label in zip(docs, y) if label == k]), minlength=1 << _BITS) for k in (1, 0))
    a, b = toxic / y.sum(), other / (len(y) - y.sum())
    mean = (a * y.sum() + b * (len(y) - y.sum())) / len(y)
    chi_square = (a - b) ** 2 / np.maximum(mean * (1 - mean), 1e-9) * y.sum() * (len(y) - y.sum()) / len(y)
    alone = np.argsort(-chi_square, kind="stable")[:terms]
    alone = alone[chi_square[alone] > least_chi_square]

    common = np.sort(np.argsort(-mean * (1 - mean), kind="stable")[:terms])
    common = common[(mean * (1 - mean))[common] > 0]
    x = presence(docs, common)
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    label = ((y - y.mean()) / y.std())[:, None]
    together = np.abs(x.T @ (x * label)) / np.sqrt((x**2).T @ ((x * label) ** 2) * len(y) + 1e-6)
    np.fill_diagonal(together, 0)
    return np.union1d(alone, common[(together > least_pair_effect).any(axis=0)])


def fit_toxicity_model(
    labelled: DataFrame, per_label: int = SAMPLE_PER_LABEL, terms: int = TERMS, width: int = 8,
    least_chi_square: float = 12.0, least_pair_effect: float = 0.35,
    epochs: int = 30, rate: float = 0.05, decay: float = 1e-4, seed: int = 7,
) -> FactorizationMachine:
    """Fit on about ``per_label`` toxic and as many other documents.

    ``labelled`` has doc_id, text and toxic (0 or 1); rows without text or
    label are ignored. :func:`telling_terms` says which terms are learned. The
    bias makes up for the different shares sampled of each label.
    Without rows of both labels the scores are constant.
    """
    sample, shares = sample_by_label(labelled.select("doc_id", "text", "toxic"), "toxic", per_label)

    def read(columns: list[list], texts: list[bytes]) -> dict:
        return {"toxic": columns[0], "terms": [hashed_terms(t).tobytes() for t in texts]}

    rows = sorted({(int(r.toxic), bytes(r.terms)) for r in map_texts(sample, ["toxic", "text"], "toxic int, terms binary", read).collect()})
    y = np.array([t for t, _ in rows], np.float32)
    if len(set(y.tolist())) < 2:
        return FactorizationMachine(np.zeros(0, np.uint32), 20.0 if y.any() else -20.0, np.zeros(0), np.zeros((0, width)))
    docs = [np.frombuffer(t, np.uint32) for _, t in rows]
    chosen = telling_terms(docs, y, terms, least_chi_square, least_pair_effect)
    x = presence(docs, chosen)
    rng = np.random.default_rng(seed)
    w, v, bias = np.zeros(len(chosen), np.float32), rng.normal(0, 0.01, (len(chosen), width)).astype(np.float32), 0.0
    seen_w, seen_v = np.full_like(w, 1e-6), np.full_like(v, 1e-6)
    for _ in range(epochs):
        order = rng.permutation(len(docs))
        for at in range(0, len(order), 64):
            part = order[at : at + 64]
            xs = x[part]
            sums = xs @ v
            error = 1 / (1 + np.exp(-np.clip(bias + xs @ w + 0.5 * ((sums**2).sum(1) - xs @ (v**2).sum(1)), -30, 30))) - y[part]
            error /= len(part)
            bias -= rate * float(error.sum())
            pull = error @ xs
            grad_w, grad_v = pull + decay * w, xs.T @ (error[:, None] * sums) - pull[:, None] * v + decay * v
            seen_w += grad_w**2
            seen_v += grad_v**2
            w -= rate * grad_w / np.sqrt(seen_w)
            v -= rate * grad_v / np.sqrt(seen_v)
    return FactorizationMachine(chosen.astype(np.uint32), bias + float(np.log(shares[0] / shares[1])), w, v)


def score_toxicity(docs: DataFrame, model: FactorizationMachine, threshold: float = 0.3) -> DataFrame:
    """doc_id, score and predicted (1 from ``threshold`` on) of every row; null texts count as empty."""
    def score(columns: list[list], texts: list[bytes | None]) -> dict:
        scores = [model.score(t) for t in texts]
        return {"doc_id": columns[0], "score": scores, "predicted": [int(s >= threshold) for s in scores]}

    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    return map_texts(docs, ["doc_id", "text"], f"doc_id {kind}, score double, predicted int", score)
