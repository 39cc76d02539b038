"""Language identification by averaged subword embeddings and a linear softmax.

The features of a text are its byte n-grams, hashed to a fixed number of buckets. Each bucket has
a small embedding, a text is the average of its buckets, and a linear layer with a softmax gives
the languages' probabilities. Embeddings and layer are trained together by stochastic gradient
descent in numpy on a bounded sample of labelled texts. A part of the sample is held back to fit
the temperature of the probabilities and the score under which a prediction is rejected.

To predict, embeddings and layer are multiplied once into one row of language scores per bucket,
so a text of any length costs one table lookup per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import slices, text_bytes

BUCKETS, GRAMS, WIDTH = 1 << 16, (2, 3, 4), 16

#: Labelled texts drawn for training, about, shared evenly among the languages.
SAMPLE_TEXTS = 4000

_FOLD = np.arange(256, dtype=np.uint8)  # letters in lower case, other ASCII as a blank
_FOLD[65:91] += 32
_FOLD[:65] = _FOLD[91:97] = _FOLD[123:128] = 32


def _buckets(data: np.ndarray, size: int) -> np.ndarray:
    """Buckets of the n-grams of ``size`` bytes that start at each byte but the last ones."""
    n = max(0, len(data) - size + 1)
    out = np.zeros(n, np.uint32)
    for k in range(size):
        out = out * np.uint32(0x01000193) + data[k : k + n]
    return ((out * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int32)


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text and the share of its n-grams in each."""
    data = _FOLD[np.frombuffer(text, np.uint8)]
    found, counts = np.unique(np.concatenate([_buckets(data, g) for g in GRAMS]), return_counts=True)
    return found, (counts / max(1, counts.sum())).astype(np.float32)


@dataclass
class LanguageModel:
    """Scores of each language by bucket, with the temperature and the least score to accept."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    accept: float = 0.0

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        z = (logits + self.bias) / self.temperature
        z = np.exp(z - z.max(axis=-1, keepdims=True))
        return z / z.sum(axis=-1, keepdims=True)

    def logits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean scores of the n-grams of each text; those that cross into the next count for none."""
        data = _FOLD[data[offsets[0] : offsets[-1]]]
        offsets = offsets - offsets[0]
        total, count = np.zeros((len(offsets) - 1, len(self.languages))), np.zeros(len(offsets) - 1)
        for g in GRAMS:
            found = self.scores[_buckets(data, g)]
            running = np.zeros((len(found) + 1, found.shape[1]))
            np.cumsum(found, axis=0, out=running[1:], dtype=np.float64)
            first, last = np.minimum(offsets[:-1], len(found)), np.clip(offsets[1:] - g + 1, 0, len(found))
            last = np.maximum(first, last)
            total += running[last] - running[first]
            count += last - first
        return total / np.maximum(count, 1)[:, None]


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: list[str], epochs: int = 8, rate: float = 4.0, precision: float = 0.99, seed: int = 7) -> LanguageModel:
    """Fits a model to feature lists and their languages; every fifth text calibrates it."""
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels], int)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    held, fit = order[::5], (order if len(order) < 5 else np.setdiff1d(order, order[::5]))
    embedding = rng.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
    layer, bias = np.zeros((WIDTH, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    steps, done = epochs * max(1, len(fit)), 0
    for _ in range(epochs):
        for k in rng.permutation(fit):
            buckets, share = texts[k]
            mean = share @ embedding[buckets]
            z = mean @ layer + bias
            slope = np.exp(z - z.max())
            slope /= slope.sum()
            slope[target[k]] -= 1
            now = np.float32(rate * (1 - done / steps))
            back = layer @ slope
            layer -= now * np.outer(mean, slope)
            bias -= now * 0.01 * slope
            embedding[buckets] -= now * np.outer(share, back)
            done += 1
    model = LanguageModel(languages, embedding @ layer, bias)
    logits = np.array([texts[k][1] @ model.scores[texts[k][0]] for k in held])
    if len(held) and len(languages) > 1:
        def loss(temperature: float) -> float:
            model.temperature = temperature
            return -np.log(model.probabilities(logits)[np.arange(len(held)), target[held]] + 1e-9).mean()

        model.temperature = min(np.geomspace(0.1, 10, 41), key=loss)
        chances = model.probabilities(logits)
        best = np.sort(chances.max(axis=1))[::-1]
        right = (chances.argmax(axis=1) == target[held])[np.argsort(-chances.max(axis=1), kind="stable")]
        good = np.flatnonzero(np.cumsum(right) / np.arange(1, len(right) + 1) >= precision)
        model.accept = float(best[good[-1]]) if len(good) else 1.0
    return model


def held_out(id: str | Column, folds: int = 5) -> Column:
    """True for documents whose id's CRC-32 is a multiple of ``folds``: they are never learnt from."""
    id = F.col(id) if isinstance(id, str) else id
    return F.coalesce(F.crc32(id.cast("string").cast("binary")) % folds == 0, F.lit(True))


def train_on_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", language: str = "lang", sample: int = SAMPLE_TEXTS) -> LanguageModel:
    """Learns from about ``sample`` labelled documents that are not held out, whole texts each."""
    known = docs.where(~held_out(id) & F.col(language).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(language).count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    parts = 1_000_000
    share = F.create_map(*(x for name, n in counts.items() for x in (F.lit(name), F.lit(int(parts * min(1, sample / len(counts) / n))))))
    drawn = known.where(F.pmod(F.xxhash64(F.col(id), F.lit("sample")), F.lit(parts)) < share[F.col(language)]).select(text, language)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(x.as_py().encode()) for x in batch.column(0)]
            columns = [pa.array([f[0] for f in found], pa.list_(pa.int32())), pa.array([f[1] for f in found], pa.list_(pa.float32())), batch.column(1)]
            yield pa.RecordBatch.from_arrays(columns, names=["buckets", "share", "language"])

    rows = drawn.mapInArrow(extract, "buckets array<int>, share array<float>, language string").toArrow().sort_by("language")
    texts = [(np.asarray(b.values), np.asarray(s.values)) for b, s in zip(rows["buckets"], rows["share"], strict=True)]
    order = sorted(range(len(texts)), key=lambda k: (rows["language"][k].as_py(), texts[k][0].tobytes(), texts[k][1].tobytes()))
    return train([texts[k] for k in order], [rows["language"][k].as_py() for k in order])


def predict_languages(docs: DataFrame, model: LanguageModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, lang_pred, score, accepted``.

    ``score`` is the calibrated probability of the language named; ``accepted`` is false where it
    falls under the level at which the calibration texts were right often enough. A text that is
    null or has no letter, or a model without languages, gives ``und`` with score 0."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, "und"], object)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for a, b in slices(offsets, 1 << 19):
                blank = np.array([not any(map(str.isalpha, x.as_py() or "")) for x in batch.column(1)[a:b]], bool)
                if model.languages:
                    chances = model.probabilities(model.logits(data, offsets[a : b + 1]))
                    best, score = chances.argmax(axis=1), chances.max(axis=1)
                else:
                    best, score = np.zeros(b - a, int), np.zeros(b - a)
                best, score = np.where(blank, len(names) - 1, best), np.where(blank, 0.0, score)
                columns = [batch.column(0)[a:b], pa.array(names[best], pa.string()), pa.array(score, pa.float64()), pa.array(~blank & (score >= model.accept) & (best < len(names) - 1))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score", "accepted"])

    return docs.select(id, text).mapInArrow(predict, f"doc_id {dict(docs.dtypes)[id]}, lang_pred string, score double, accepted boolean")
