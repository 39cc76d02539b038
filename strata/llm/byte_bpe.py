"""Byte-level BPE encoding and decoding as a reduction over a tree of text halves.

Encodings of neighbouring pieces of text form a monoid: two are joined by encoding a window around
their seam anew and keeping the tokens outside of it. A long text is halved until its leaves are
short, and the leaves are joined up the tree. The result equals encoding the text in one go:

* Words of the split pattern never run from a visible character into a following space or line
  feed, and where one starts depends on nothing before it. A window that reaches from such a place
  left of the seam to one right of it therefore splits as the whole text does.
* Within one long word, a list of tokens is its encoding exactly if every two neighbours encode to
  themselves when joined. A window grows until both pairs at its edges pass that test.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How text is split into words before merging; goes with the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of a text, or bytes of a word, that are encoded without halving.
LEAF = 32_768

_SEAM = re.compile(r"(?<=\S)[ \n]")


class TreeEncoder:
    """Encodes and decodes texts of any length by the ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, leaf: int = LEAF):
        self.base = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.bytes_of = self.base.decode_single_token_bytes
        self.leaf = leaf

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf:
            return self.base.encode_ordinary(text)
        half = len(text) // 2
        return self._join(text[:half], self.encode(text[:half]), text[half:], self.encode(text[half:]))

    def _join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        start, end, reach = 0, len(right), 64
        while reach < len(left):  # the last place to cut in a tail that grows until it has one
            found = [m.start() for m in _SEAM.finditer(left, len(left) - reach)]
            if found:
                start = found[-1]
                break
            reach *= 2
        if first := _SEAM.search(right):
            end = first.start()
        tail, head = left[start:], right[:end]
        before = len(left_ids) - len(self._window(tail)) if start else 0
        after = len(self._window(head)) if end < len(right) else len(right_ids)
        return left_ids[:before] + self._window(tail + head) + right_ids[after:]

    def _window(self, text: str) -> list[int]:
        """Encodes a window; only one that holds a very long word is more than a leaf."""
        if len(text) <= self.leaf:
            return self.base.encode_ordinary(text)
        import regex

        return [i for word in regex.findall(self.base._pat_str, text) for i in self.encode_word(word.encode())]

    def encode_word(self, word: bytes) -> list[int]:
        """Encodes one word of the split pattern, by halves if it is long."""
        if len(word) <= self.leaf:
            return self.base._encode_single_piece(word)
        half = len(word) // 2
        left, right, reach = self.encode_word(word[:half]), self.encode_word(word[half:]), 4
        while True:
            a, b = max(0, len(left) - reach), min(len(right), reach)
            middle = self.base._encode_single_piece(b"".join(map(self.bytes_of, left[a:] + right[:b])))
            if (a == 0 or self._settled(left[a - 1], middle[0])) and (b == len(right) or self._settled(middle[-1], right[b])):
                return left[:a] + middle + right[b:]
            reach *= 2

    def _settled(self, one: int, two: int) -> bool:
        return self.base._encode_single_piece(self.bytes_of(one) + self.bytes_of(two)) == [one, two]

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of the tokens, put together up the same kind of tree."""
        if len(ids) <= self.leaf:
            return self.base.decode_bytes(ids)
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def read_ranks(path: str) -> dict[bytes, int]:
    """Reads a rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoder(name: str) -> TreeEncoder:
    return TreeEncoder(read_ranks(SparkFiles.get(name)))


def encode_documents(docs: DataFrame, ranks_path: str, id: str = "doc_id", text: str = "text", with_ids: bool = True) -> DataFrame:
    """One row per document: ``doc_id, n_tokens, ids, ids_sha256, decoded_sha256``.

    The first digest is that of the ids as little-endian unsigned 32-bit integers, the second that
    of the bytes decoded from them. ``ids`` (array of int) is left out without ``with_ids``. A null
    text counts as empty. The rank file goes to the executors through Spark."""
    docs.sparkSession.sparkContext.addFile(ranks_path)
    name = os.path.basename(ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in batches:
            counts, tokens, encoded, decoded = [], [], [], []
            for value in batch.column(1):
                ids = encoder.encode(value.as_py() or "")
                raw = np.array(ids, "<u4")
                counts.append(len(ids))
                encoded.append(hashlib.sha256(raw).hexdigest())
                decoded.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
                if with_ids:
                    tokens.append(raw.astype(np.int32))
            out = {"doc_id": batch.column(0), "n_tokens": pa.array(counts, pa.int64())}
            if with_ids:
                out["ids"] = pa.array(tokens, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(out | {"ids_sha256": pa.array(encoded, pa.string()), "decoded_sha256": pa.array(decoded, pa.string())})

    kind = dict(docs.dtypes)[id]
    schema = f"doc_id {kind}, n_tokens long, " + "ids array<int>, " * with_ids + "ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col(id), F.col(text)).mapInArrow(encode, schema)
