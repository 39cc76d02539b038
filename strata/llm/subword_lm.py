"""Scores documents by the probability of their text, summed over all ways to spell it in subwords.

The pieces of an existing vocabulary span a lattice over each word. A forward recursion in log space
adds up all paths through it, so the probability does not hang on one segmentation. The vocabulary's
own scores give each piece its first weight. Expected counts over the words of the training documents
then refine the weights, piece by piece; the vocabulary itself stays as it is.

A word that the training documents hold is more likely than its spelling: its own count is added to
what the lattice gives it, which is weighted by the number of distinct words (a new word came up that
often). So the model has a row for every distinct word, spread over the cluster, and each is taken
through the lattice once, however often it occurs. Probabilities of all texts add up to one.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.blocks import block_keys, in_blocks, values_of, with_values
from strata.sources.workspace import new_workspace

#: Characters of words that are taken through the lattice at once.
AT_ONCE = 1 << 16

_MARK, _BASE = 0x110001, np.uint64(0x9E3779B97F4A7C15)  # stands before a word; multiplier of piece hashes
_FOLD = bytes(c + 32 if 65 <= c <= 90 else 32 if 9 <= c <= 13 else c for c in range(256))


def _characters(words: list[str]) -> np.ndarray:
    """Character codes of words of one length, each behind the mark. A mark inside a word is only a
    character."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).astype(np.uint64)
    codes[codes == ord("▁")] = _MARK + 1
    return np.hstack([np.full((len(words), 1), _MARK, np.uint64), codes])


@dataclass
class Pieces:
    """A vocabulary: hashes of its pieces in rising order, the characters of the longest one, which
    pieces begin a word, the piece of each byte, and the weights that its own scores give."""

    hashes: np.ndarray
    longest: int
    begins: np.ndarray
    bytes: np.ndarray
    prior: np.ndarray

    @classmethod
    def read(cls, path: str) -> Pieces:
        """Reads a sentencepiece model that can spell any character in bytes. Its scores rank the
        pieces, so weights fall with the rank."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        found, spelled = [], {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                spelled[int(piece[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or "▁" in piece[1:]):
                codes = np.frombuffer(piece.encode("utf-32-le"), "<u4").astype(np.uint64)
                if piece[0] == "▁":
                    codes[0] = _MARK
                h = np.zeros(1, np.uint64)
                for c in codes:
                    h = h * _BASE + c
                found.append((int(h[0]), len(piece), piece[0] == "▁", 1 / (1 - model.get_score(i))))
        if len(spelled) < 256:
            raise ValueError("the vocabulary cannot spell every byte")
        found.sort()
        hashes, lengths, begins, prior = (np.array(x, t) for x, t in zip(zip(*found, strict=True), (np.uint64, int, bool, float), strict=True))
        places = np.arange(256) + len(found)
        rare = np.full(256, prior.min())
        return cls(hashes, int(lengths.max()), np.r_[begins, np.zeros(256, bool)], places, np.r_[prior, rare])

    def weights(self, counts: np.ndarray, words: float) -> tuple[np.ndarray, float]:
        """Log probability of each piece, and of a word's end, from expected counts. Pieces that begin
        words share one unit; all others share it with the end. The vocabulary's weights count as
        much as one sighting for each piece."""
        out = np.empty(len(counts))
        ends = 1.0
        for part, end in ((self.begins, 0.0), (~self.begins, 1.0)):
            prior = self.prior[part] / self.prior[part].sum() * part.sum()
            total = counts[part].sum() + part.sum() + end * (words + 1)
            out[part] = np.log((counts[part] + prior) / total)
            ends = (words + 1) / total
        return out, float(np.log(ends))


class Lattice:
    """Probabilities of words under weighted pieces."""

    def __init__(self, pieces: Pieces, weights: np.ndarray, end: float):
        self.pieces, self.weights, self.end = pieces, weights, end
        self.maybe = np.zeros(1 << 20, bool)  # which leading hash bits any piece has
        self.maybe[pieces.hashes >> np.uint64(44)] = True

    def _arcs(self, codes: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray], dict[int, np.ndarray]]:
        """For each length the piece at every place (-1: none) and its weight; characters that no
        piece of one character holds weigh as much as their bytes, which are returned too."""
        pieces, weights, h = [], [], np.zeros(codes.shape, np.uint64)
        for size in range(1, min(self.pieces.longest, codes.shape[1]) + 1):
            h = h[:, : codes.shape[1] - size + 1] * _BASE + codes[:, size - 1 :]
            piece = np.full(h.shape, -1, np.int32)
            at = np.nonzero(self.maybe[h >> np.uint64(44)])
            place = np.minimum(np.searchsorted(self.pieces.hashes, h[at]), len(self.pieces.hashes) - 1)
            piece[at] = np.where(self.pieces.hashes[place] == h[at], place, -1)
            pieces.append(piece)
            weights.append(np.where(piece >= 0, self.weights[piece], -np.inf))
        spelled = {}
        for c in np.unique(codes[pieces[0] < 0]):
            if c != _MARK:
                spelled[int(c)] = self.pieces.bytes[list((chr(c) if c < _MARK else "▁").encode())]
                weights[0][(codes == c) & (pieces[0] < 0)] = self.weights[spelled[int(c)]].sum()
        return pieces, weights, spelled

    @staticmethod
    def _sum(terms: list[np.ndarray]) -> np.ndarray:
        """Log of a sum of probabilities given by their logs."""
        stacked = np.array(terms)
        most = stacked.max(axis=0)
        safe = np.where(np.isfinite(most), most, 0)
        with np.errstate(divide="ignore"):
            return safe + np.log(np.exp(stacked - safe).sum(axis=0))

    @staticmethod
    def _totals(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each distinct key, and the sum of its values."""
        keys, place = np.unique(keys, return_inverse=True)
        return keys, np.bincount(place, values)

    def _forward(self, weights: list[np.ndarray], n: int, length: int) -> list[np.ndarray]:
        reached = [np.zeros(n)]
        for to in range(1, length + 1):
            reached.append(self._sum([reached[to - s] + weights[s - 1][:, to - s] for s in range(1, min(to, len(weights)) + 1)]))
        return reached

    def score(self, words: list[str]) -> np.ndarray:
        """Natural log of the probability of each word."""
        out = np.empty(len(words))
        for at, codes in self._alike(words):
            _, weights, _ = self._arcs(codes)
            out[at] = self._forward(weights, *codes.shape)[-1] + self.end
        return out

    def expected(self, words: list[str], times: np.ndarray) -> np.ndarray:
        """How often each piece is used, on average over all ways to spell the words."""
        out = np.zeros(len(self.weights))
        for at, codes in self._alike(words):
            n, length = codes.shape
            pieces, weights, spelled = self._arcs(codes)
            reached = self._forward(weights, n, length)
            left = [np.zeros(n)]  # from each place to the end, the last place first
            for start in range(length - 1, -1, -1):
                left.append(self._sum([weights[s - 1][:, start] + left[length - start - s] for s in range(1, min(length - start, len(weights)) + 1)]))
            before, after = np.array(reached).T, np.array(left[::-1]).T  # by word and place
            for size, (piece, weight) in enumerate(zip(pieces, weights, strict=True), 1):
                word, start = np.nonzero(np.isfinite(weight))
                share = np.exp(before[word, start] + weight[word, start] + after[word, start + size] - before[word, -1]) * times[at[word]]
                used = piece[word, start]
                known = used >= 0
                out += np.bincount(used[known], share[known], len(out))
                if not known.all():
                    for c, total in zip(*self._totals(codes[word[~known], start[~known]], share[~known]), strict=True):
                        np.add.at(out, spelled[int(c)], total)
        return out

    @staticmethod
    def _alike(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places and character codes of words of equal length, some at a time."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            step = max(1, AT_ONCE // max(1, int(lengths[same[0]]))) if len(same) else 1
            for k in range(0, len(same), step):
                yield same[k : k + step], _characters([words[i] for i in same[k : k + step]])


def _by_byte(codes: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on: the upper ones, mostly zero, then compress well."""
    return np.ascontiguousarray(codes.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _from_bytes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers the words of each block of ``text, id, train`` rows."""
    for block, (texts, ids, train) in in_blocks(batches):
        place: dict[bytes, int] = {}
        counts: Counter = Counter()
        codes, lengths = [], []
        for text, learn in zip(texts, train, strict=True):
            words = text.encode().translate(_FOLD).split(b" ")
            words = list(filter(None, words))
            for w in set(words).difference(place):
                place[w] = len(place)
            if learn:
                counts.update(words)
            codes.append(np.fromiter(map(place.__getitem__, words), "<u4", len(words)))
            lengths.append(len(words))
        found = pa.array(list(place), pa.binary()).cast(pa.string())
        row = [block, _by_byte(np.concatenate(codes)), lengths, train, sum(map(bool, train)), found, list(map(counts.__getitem__, place))]
        types = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.int64(), pa.list_(pa.string()), pa.list_(pa.int64())]
        columns = [pa.ListArray.from_arrays([0, len(found)], found) if v is found else pa.array([v], t) for v, t in zip(row, types, strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array([ids]), *columns], names=["ids", "block", "codes", "lengths", "train", "trained", "words", "counts"])


def fit_pieces(words: DataFrame, pieces: Pieces, rounds: int = 2) -> tuple[np.ndarray, float]:
    """Weights of the pieces, and of a word's end, from ``key, c`` rows: words and their counts. Each
    round sends the driver one number for each piece."""
    seen = words.where("c > 0")
    total = seen.agg(F.sum("c")).first()[0] or 0
    counts, fitted = np.zeros(len(pieces.prior)), pieces.weights(np.zeros(len(pieces.prior)), 0)
    for _ in range(rounds if total else 0):

        def expect(batches: Iterator[pa.RecordBatch], fitted=fitted) -> Iterator[pa.RecordBatch]:
            lattice, out = Lattice(pieces, *fitted), np.zeros(len(pieces.prior))
            for batch in batches:
                out += lattice.expected(batch.column(0).to_pylist(), batch.column(1).to_numpy().astype(float))
            used = np.flatnonzero(out)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(out[used])], names=["piece", "n"])

        counts = np.zeros(len(pieces.prior))
        for piece, n in seen.select("key", "c").mapInArrow(expect, "piece long, n double").groupBy("piece").agg(F.sum("n")).collect():
            counts[piece] = n
        fitted = pieces.weights(counts, total)
    return fitted


def score_documents(docs: DataFrame, train: Column, vocabulary_path: str, rounds: int = 2, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``train`` (whether it was learnt from), ``n_tokens`` (words
    and one end), ``n_known`` (those that the training documents hold), ``train_tokens`` (in all of
    these), ``base_score`` and ``score``.

    Both scores are log10 probabilities of the whole text, A to Z lower-cased. ``score`` is this
    module's model, ``base_score`` plain word counts, each one higher than seen. A null text counts as
    empty: it is an end alone. A null in ``train`` counts as false. Rows that repeat an id each count
    and are returned. Without training documents the vocabulary's own weights score all texts."""
    spark = docs.sparkSession
    kind = docs.schema[id].dataType.simpleString()
    root = new_workspace(spark, "subword-lm")
    schema = f"ids array<{kind}>, block long, codes binary, lengths array<long>, train array<boolean>, trained long, words array<string>, counts array<long>"
    docs.select(text, id, F.coalesce(train, F.lit(False))).mapInArrow(_encode, schema).write.parquet(f"{root}/blocks")
    blocks = spark.read.schema(schema).parquet(f"{root}/blocks")
    keys = block_keys(blocks, "words", "counts")
    keys.groupBy("key").agg(F.sum("counts").alias("c")).write.parquet(f"{root}/words")
    words = spark.read.schema("key string, c long").parquet(f"{root}/words")

    ends = blocks.agg(F.sum("trained")).first()[0] or 0
    seen, distinct = words.where("c > 0").agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    tokens, distinct = seen + ends, distinct + (ends > 0)
    pieces = Pieces.read(vocabulary_path)
    fitted = fit_pieces(words, pieces, rounds)
    log_total = np.log10(tokens + distinct + 2)

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces, *fitted)
        for batch in batches:
            spelled = lattice.score(batch.column(0).to_pylist()) + np.log(distinct + 1)
            with np.errstate(divide="ignore"):
                own = np.log(batch.column(1).to_numpy().astype(float))
            cost = np.logaddexp(own, spelled) / np.log(10) - log_total
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cost)], names=["key", "c", "cost"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                value = lambda name: batch.column(name)[k]
                codes, lengths = _from_bytes(value("codes").as_py()), value("lengths").values.to_numpy()
                c, cost = (values_of(value("found"), x) for x in ("c", "cost"))
                doc = np.repeat(np.arange(len(lengths)), lengths)
                total = lambda x: np.bincount(doc, x[codes], len(lengths))
                base = total(np.log10(c + 1)) + np.log10(ends + 1) - (lengths + 1) * np.log10(tokens + distinct + 1)
                known = total(c > 0).astype(np.int64) + (ends > 0)
                score = total(cost) + np.log10(ends + 1) - log_total
                columns = [lengths + 1, known, np.full(len(lengths), tokens), base, score]
                yield pa.RecordBatch.from_arrays([value("ids").values, value("train").values, *map(pa.array, columns)], names=["doc_id", "train", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    priced = words.mapInArrow(price, "key string, c long, cost double")
    found = with_values(blocks.select("ids", "block", "codes", "lengths", "train"), keys, priced, "c", "cost")
    return found.mapInArrow(add_up, f"doc_id {kind}, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
