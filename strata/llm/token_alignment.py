"""Which tokens of one tokenizer correspond to which of another, over a whole corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the two are linked,
and such places cut a text into groups. Most groups are one token on either side with the same bytes.
Those need no pair: a table made beforehand leads from the first tokenizer's id to the other's of the
same bytes, and their links are counted in a vector as long as the vocabulary. Only the links of other
groups are counted as pairs of ids and shuffled.

Neither tokenizer merges across the place where a blank or line feed follows a visible character. So
texts are cut there, and each distinct piece is encoded and aligned once for as long as a task
remembers it.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.byte_bpe import PATTERN, read_ranks
from strata.llm.blocks import block_keys, in_blocks, values_of, with_values
from strata.sources.workspace import new_workspace

#: Pieces of text that a worker remembers, in some 200 MB.
REMEMBERED = 400_000

#: Text in a block, in characters. Few pairs are counted for each, so small blocks cost little.
BLOCK = 2 << 20

_CHUNK = re.compile(r" +[^ ]*(?:(?<=\s) +[^ ]*)*")  # cut before blanks that follow a visible character
_LINE = re.compile(r"(?<=\S)(?=\n)")
_PAIR = 1 << 31  # marks the number of an irregular link's pair; other links are the first side's id


class TokenPair:
    """A byte-level tokenizer (rank file) and a piece tokenizer (``sentencepiece`` model), with the
    bytes of their tokens."""

    def __init__(self, ranks_path: str, pieces_path: str):
        import sentencepiece

        ranks = read_ranks(ranks_path)
        self.a = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        size = range(self.b.get_piece_size())
        pieces = [self.b.id_to_piece(i) for i in size]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(size, pieces, strict=True)]
        same = {data: i for i, data in reversed(list(enumerate(self.b_bytes))) if not (self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i))}
        self.same = np.full(max(ranks.values()) + 1, -1, np.int64)  # first side's id -> other id of the same bytes
        self.a_size = np.zeros(len(self.same), np.int64)
        for data, i in ranks.items():
            self.same[i], self.a_size[i] = same.get(data, -1), len(data)
        self.b_size = np.fromiter(map(len, self.b_bytes), np.int64)
        self.names = np.array([f"{i}{end}" for i in range(max(len(self.same), len(size))) for end in ",|;\n"], object)
        self.cuts = not any(re.search("[^▁]▁|\n", p) for p in pieces)
        self.known: dict[str, tuple | None] = {}
        self.pairs: dict[int, int] = {}

    def _align(self, a: list[list[int]], b: list[list[int]]) -> Iterator[tuple]:
        """For pieces of text given as both sides' ids: links as codes, groups as text, and how many
        tokens each side has. All pieces lie behind one another, so it takes one pass over their ends."""
        n_a, n_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (a, b))
        one, two = (np.fromiter(chain.from_iterable(x), np.int64, n.sum()) for x, n in ((a, n_a), (b, n_b)))
        _, last_a, last_b = np.intersect1d(np.cumsum(self.a_size[one]), np.cumsum(self.b_size[two]), assume_unique=True, return_indices=True)
        x, y = one[last_a], two[last_b]
        regular = (np.diff(last_a, prepend=-1) == 1) & (np.diff(last_b, prepend=-1) == 1) & (self.same[x] == y)
        codes = x.astype("<u4")
        codes[~regular] = [_PAIR | self.pairs.setdefault(p, len(self.pairs)) for p in (x << 32 | y)[~regular].tolist()]
        pieces_end = np.searchsorted(last_a, np.cumsum(n_a) - 1)  # each piece's last group

        # Ids as text, each with what follows it, in the order of groups and sides.
        after_a, after_b = np.zeros(len(one), np.int64), np.zeros(len(two), np.int64)
        after_a[last_a], after_b[last_b] = 1, 2
        after_b[last_b[pieces_end]] = 3
        group = np.r_[2 * np.searchsorted(last_a, np.arange(len(one))), 2 * np.searchsorted(last_b, np.arange(len(two))) + 1]
        names = self.names[np.r_[4 * one + after_a, 4 * two + after_b][np.argsort(group, kind="stable")]]
        edges = (4 * np.r_[0, pieces_end + 1]).tolist()
        data = codes.tobytes()
        return zip((data[i:j] for i, j in pairwise(edges)), "".join(names.tolist()).split("\n"), n_a.tolist(), n_b.tolist())

    def _encode(self, texts: list[str]) -> list[tuple | None]:
        """Aligns pieces of text, each as it stands behind another one; None for one that the second
        tokenizer does not spell byte by byte."""
        # This tokenizer puts a blank before each text. It stands for the piece's own blank, or makes
        # a token of its own before a line feed.
        second = self.b.encode([t[1:] if t[0] == " " else t for t in texts], num_threads=1)
        second = [b if t[0] == " " else b[1:] for t, b in zip(texts, second, strict=True)]
        good = [k for k, (t, b) in enumerate(zip(texts, second, strict=True)) if b"".join(map(self.b_bytes.__getitem__, b)) == t.encode()]
        out: list[tuple | None] = [None] * len(texts)
        if good:
            for k, found in zip(good, self._align([self.a.encode_ordinary(texts[k]) for k in good], [second[k] for k in good])):
                out[k] = found
        return out

    def _learn(self, chunks: set[str]) -> None:
        lines = {c: _LINE.split(c) for c in chunks}
        new = list({x for parts in lines.values() for x in parts}.difference(self.known))
        self.known.update(zip(new, self._encode(new), strict=True))
        for chunk, parts in lines.items():
            if len(parts) > 1:
                found = [self.known[x] for x in parts]
                self.known[chunk] = None if None in found else tuple(join(part) for join, part in zip((b"".join, ";".join, sum, sum), zip(*found, strict=True), strict=True))

    def align(self, text: str) -> tuple | None:
        """As ``_encode`` for a blank and the text; None too if the text is empty."""
        if not text:
            return None
        text = " " + text
        if not self.cuts:
            return self._encode([text])[0]
        chunks = _CHUNK.findall(text)
        if new := set(chunks).difference(self.known):
            self._learn(new)
        found = [self.known[c] for c in chunks]
        if None in found:
            return self._encode([text])[0]
        codes, groups, n_a, n_b = zip(*found, strict=True)
        return b"".join(codes), ";".join(groups), sum(n_a), sum(n_b)

    def forget(self, beyond: int = REMEMBERED) -> None:
        """Drops what was remembered once it is too much; not while codes of a block are in use."""
        if len(self.known) > beyond:
            self.known, self.pairs = {}, {}


@lru_cache(maxsize=1)
def _tokenizers(ranks_name: str, pieces_name: str) -> TokenPair:
    return TokenPair(SparkFiles.get(ranks_name), SparkFiles.get(pieces_name))


_ARRAYS = {"ids": None, "n_a": pa.int64(), "n_b": pa.int64(), "n_links": pa.int64(), "groups": pa.string()}
_BLOCK = {"codes": pa.binary(), "keys": pa.list_(pa.int64()), "counts": pa.list_(pa.int64()), "same_ids": pa.list_(pa.int32()), "same_others": pa.list_(pa.int32()), "same_counts": pa.list_(pa.int64())}


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of neighbouring stretches, which may be empty."""
    total, end = np.r_[0, np.cumsum(values)], np.cumsum(lengths)
    return total[end] - total[end - lengths]


def _look_up(same: np.ndarray, best: np.ndarray):
    """Counts for the links of blocks, from ``same`` (first id, second id of the same bytes, links) and
    ``best`` (second id, links of its most frequent other pair). No tokenizer is needed for it."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _tokenizers.cache_clear()  # a worker that encoded before has no more use for what it remembers
        regular, identity = np.zeros((2, same[:, 0].max(initial=0) + 1), np.int64)
        regular[same[:, 0]], identity[same[:, 0]] = same[:, 2], same[:, 1]
        most = np.zeros(max(same[:, 1].max(initial=0), best[:, 0].max(initial=0)) + 1, np.int64)
        for second, n in (same[:, 1:].T, best.T):
            np.maximum.at(most, second, n)
        for batch in batches:
            for row in range(len(batch)):
                values = {name: batch.column(name)[row] for name in ("ids", "n_a", "n_b", "n_links", "groups")}
                values = {name: v.values for name, v in values.items()}
                code = np.frombuffer(batch.column("codes")[row].as_py(), "<u4")
                count, second, pair = np.zeros(len(code), np.int64), np.zeros(len(code), np.int64), code >= _PAIR
                count[~pair], second[~pair] = regular[code[~pair]], identity[code[~pair]]
                if pair.any():
                    place = code[pair] - _PAIR
                    count[pair] = values_of(batch.column("found")[row], "total")[place]
                    second[pair] = batch.column("keys")[row].values.to_numpy()[place] & 0xFFFFFFFF
                links = values["n_links"].to_numpy()
                out = [values["ids"], values["n_a"], values["n_b"], links, links, _sums(count == most[second], links), _sums(count, links), values["groups"]]
                yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in out], names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return look_up


def align_documents(docs: DataFrame, ranks_path: str, pieces_path: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, its tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair of ids is, over all documents, the most frequent one of its second
    id), ``count_sum`` (how often the links' pairs occur over all documents, summed) and
    ``groups_sha256``, the digest of the groups as ``a1,a2|b1;a3|b2,b3``.

    Texts are encoded behind one blank. A null or empty text, or one that either tokenizer does not
    spell byte by byte, has no tokens: all numbers are 0 and the digest is empty text. Rows that repeat
    an id each count and are returned; other columns are not read."""
    spark = docs.sparkSession
    for path in (ranks_path, pieces_path):
        spark.sparkContext.addFile(path)
    names = os.path.basename(ranks_path), os.path.basename(pieces_path)
    kind = docs.schema[id].dataType

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(*names)
        same = np.zeros(len(both.same), np.int64)
        row = lambda **values: pa.RecordBatch.from_pydict({k: pa.array([v], t) for (k, t), v in zip(types.items(), (values.get(k) for k in types), strict=True)})
        for block, (texts, ids) in in_blocks(batches, BLOCK):
            both.forget()
            n_a, n_b, links, digests, codes = [], [], [], [], []
            for t in texts:
                code, groups, a, b = both.align(t) or (b"", None, 0, 0)
                codes.append(code)
                n_a.append(a)
                n_b.append(b)
                links.append(len(code) // 4)
                digests.append("" if groups is None else hashlib.sha256(groups.encode()).hexdigest())
            code = np.frombuffer(b"".join(codes), "<u4").copy()
            regular = code < _PAIR
            same += np.bincount(code[regular], minlength=len(same))
            used, place, counts = np.unique(code[~regular] - _PAIR, return_inverse=True, return_counts=True)
            code[~regular] = _PAIR | place.astype(np.uint32)
            pairs = np.fromiter(both.pairs, np.int64, len(both.pairs))[used]
            yield row(block=block, ids=ids, n_a=n_a, n_b=n_b, n_links=links, groups=digests, codes=code.tobytes(), keys=pairs, counts=counts)
        both.forget(0)  # the worker lives on beside later stages
        at = np.flatnonzero(same)
        if len(at):
            yield row(same_ids=at.astype(np.int32), same_others=both.same[at].astype(np.int32), same_counts=same[at])
        pa.default_memory_pool().release_unused()

    from pyspark.sql.pandas.types import to_arrow_type

    types = {"block": pa.int64()} | {k: pa.list_(t or to_arrow_type(kind)) for k, t in _ARRAYS.items()} | _BLOCK
    schema = f"block long, ids array<{kind.simpleString()}>, n_a array<long>, n_b array<long>, n_links array<long>, groups array<string>, codes binary, keys array<long>, counts array<long>, same_ids array<int>, same_others array<int>, same_counts array<long>"
    path = f"{new_workspace(spark, 'token-alignment')}/blocks"
    docs.select(text, id).mapInArrow(encode, schema).write.parquet(path)
    written = spark.read.schema(schema).parquet(path)
    blocks = written.where(F.col("block").isNotNull())

    # Vectors as long as a vocabulary: links between tokens of the same bytes, and each second id's best.
    same = written.select(F.explode(F.arrays_zip("same_ids", "same_others", "same_counts")).alias("s"))
    same = np.array(same.groupBy("s.same_ids", "s.same_others").agg(F.sum("s.same_counts")).collect(), np.int64).reshape(-1, 3)
    keys = block_keys(blocks, "keys", "counts")
    totals = keys.groupBy("key").agg(F.sum("counts").alias("total"))
    best = np.array(totals.groupBy(F.col("key").bitwiseAND(0xFFFFFFFF)).agg(F.max("total")).collect(), np.int64).reshape(-1, 2)

    found = with_values(blocks.select("block", "ids", "n_a", "n_b", "n_links", "groups", "codes", "keys"), keys, totals, "total")
    out = f"doc_id {kind.simpleString()}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return found.mapInArrow(_look_up(same, best), out)
