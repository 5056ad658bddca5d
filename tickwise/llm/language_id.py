"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its hashed subwords, followed by a
linear softmax. Both are trained by stochastic gradient descent in numpy on a
bounded sample. Confidence is calibrated on rows kept out of training, and
texts whose language stays doubtful can be rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tickwise.llm.blocks import LOWER, map_texts
from tickwise.llm.sampling import sample_by_label

UNKNOWN = "und"
BUCKETS = 1 << 15
SAMPLE_PER_LANGUAGE = 600
_PIECE = 1 << 20
# Lower-cases ASCII letters and turns ASCII characters that aren't letters into spaces.
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in LOWER)
_ASCII_LETTER = re.compile(rb"[A-Za-z]")
_LETTER = regex.compile(r"\p{L}")


def has_letter(text: bytes | None) -> bool:
    return text is not None and bool(_ASCII_LETTER.search(text) or _LETTER.search(text.decode()))


def subwords(text: bytes) -> Iterator[np.ndarray]:
    """Buckets of all three- and four-byte subwords, word ends included, in pieces."""
    data = b" " + text.translate(_LETTERS) + b" "
    for start in range(0, len(data) - 2, _PIECE):
        b = np.frombuffer(data[start : start + _PIECE + 3], np.uint8).astype(np.uint32)
        three = b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)
        yield (three[:_PIECE] * np.uint32(2654435761)) >> np.uint32(17)
        yield ((three[:-1] | b[3:] << np.uint32(24)) * np.uint32(2246822519) + np.uint32(1)) >> np.uint32(17)


@dataclass
class LanguageModel:
    """Scores per subword bucket and language; ``reject_below`` is a calibrated confidence."""

    languages: list[str]
    scores: np.ndarray
    temperature: float
    reject_below: float

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without letters."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        total, n = np.zeros(len(self.languages)), 0
        for buckets in subwords(text):
            total += self.scores.take(buckets, axis=0).sum(axis=0, dtype=np.float64)
            n += len(buckets)
        p = _softmax(total / n / self.temperature)
        return self.languages[int(p.argmax())], float(min(1.0, p.max()))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _counted(columns: list[list], texts: list[bytes]) -> dict:
    pairs = [np.unique(np.concatenate(list(subwords(t))), return_counts=True) for t in texts]
    return {"lang": columns[0], "buckets": [b.astype(np.uint16).tobytes() for b, _ in pairs],
            "counts": [c.astype(np.uint32).tobytes() for _, c in pairs]}


def fit_language_model(
    labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, width: int = 16, epochs: int = 6,
    rate: float = 0.3, reject_below: float = 0.4, seed: int = 7,
) -> LanguageModel:
    """Fit on about ``per_language`` documents of each language.

    ``labelled`` has doc_id, text and lang; rows without text or lang are
    ignored. What a document sends to the driver is bounded by the number of
    buckets. Every fifth document serves for calibration alone.
    """
    sample, _ = sample_by_label(labelled.select("doc_id", "text", "lang"), "lang", per_language)
    rows = map_texts(sample, ["lang", "text"], "lang string, buckets binary, counts binary", _counted).collect()
    rng = np.random.default_rng(seed)
    rows = sorted(rows, key=lambda r: (r.lang, bytes(r.buckets), bytes(r.counts)))
    languages = sorted({r.lang for r in rows})
    docs = []
    for i in rng.permutation(len(rows)):
        share = np.frombuffer(rows[i].counts, np.uint32).astype(np.float32)
        docs.append((np.frombuffer(rows[i].buckets, np.uint16), share / share.sum(), languages.index(rows[i].lang)))
    held, train = docs[::5], [d for i, d in enumerate(docs) if i % 5] or docs
    embeddings = rng.uniform(-1 / width, 1 / width, (BUCKETS, width)).astype(np.float32)
    weights = np.zeros((width, len(languages)), np.float32)
    steps = epochs * len(train)
    for step in range(steps):
        buckets, share, label = train[step % len(train)]
        average = share @ embeddings[buckets]
        error = -_softmax(average @ weights)
        error[label] += 1
        speed = np.float32(rate * (1 - step / steps))
        pull = weights @ error
        weights += speed * np.outer(average, error)
        embeddings[buckets] += speed * len(buckets) ** 0.5 * share[:, None] * pull
    scores = embeddings @ weights
    temperature = 1.0
    if held and len(languages) > 1:
        logits = np.array([share @ scores[buckets] for buckets, share, _ in held])
        truth = np.array([label for _, _, label in held])
        loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
        temperature = float(min(np.geomspace(0.01, 1000, 120), key=loss))
    return LanguageModel(languages, scores, temperature, reject_below)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and accepted of every row of ``docs``.

    Null texts and texts without a letter are ``und`` with score 0 and not
    accepted, as is every text when the model knows no language.
    """
    def predict(columns: list[list], texts: list[bytes | None]) -> dict:
        found = [model.predict(t) for t in texts]
        return {"doc_id": columns[0], "lang_pred": [a for a, _ in found], "score": [b for _, b in found],
                "accepted": [b >= model.reject_below for _, b in found]}

    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    return map_texts(docs, ["doc_id", "text"], f"doc_id {kind}, lang_pred string, score double, accepted boolean", predict)


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose language the model accepts."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array([model.predict(t)[1] >= model.reject_below for t in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
