"""Packs tokenised documents into training sequences by multiway differencing.

Every task packs the documents of its partition, block by block, so nothing is shuffled and a hot
source makes no hot task. In a block, whole windows are cut from each document first. The tails
left are dealt to windows by Karmarkar and Karp's differencing: each tail starts as a partition of
its own, and the two most uneven partitions are merged over and over, the fullest window of one
with the emptiest of the other. What a window then holds beyond its capacity is cut off and fills
those that hold less. The number of windows follows the tokens at hand, so it rises with every
window's worth of them. A part too small for a window waits for the next block; at the end of a
partition it goes to sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame

from strata.llm.worker_memory import give_back

#: Tokens in a full sequence, and tails that are partitioned at once.
WINDOW, BLOCK = 2048, 128

#: Pieces, and token ids with them, that are handed on at once.
ROWS, IDS = 4000, 1 << 19

#: Words whose ids a worker keeps at once, in some 80 MB, and those that stay when these are too many or
#: a task has ended.
CACHED_WORDS, LASTING_WORDS = 400_000, 150_000

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\n", b"abcdefghijklmnopqrstuvwxyz ")


class WordTokenizer:
    """Token ids of texts by a tokenizer that ignores case, drops white space, and merges neither
    across it nor between letters and marks.

    Such a tokenizer treats every word alike wherever it stands, and a comma or full stop after a
    letter apart from it. So words are encoded once and their ids looked up. What counts is the
    letter after normalisation, which may leave an accent of its own at the end: such a word is
    encoded with its mark. Ids come as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # a text cannot spell a special token
        self.known: dict[str, bytes] = {"": b""}

    def forget(self) -> None:
        """Keeps only the words that were met first, which are the frequent ones for the most part."""
        self.known = dict(islice(self.known.items(), LASTING_WORDS))

    def _ends_in_letter(self, word: str) -> bool:
        if word[-1].isascii() or self.tokenizer.normalizer is None:
            return word[-1].isalpha()
        return self.tokenizer.normalizer.normalize_str(word)[-1:].isalpha()

    def encode(self, text: str) -> bytes:
        words = text.encode().translate(_LOWER).decode().split(" ")
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            new = {w for w in words if w not in self.known}
        if len(self.known) + 2 * len(new) > CACHED_WORDS:
            self.forget()
            new = {w for w in words if w not in self.known}
        marked = [w for w in new if len(w) > 1 and w[-1] in ",." and self._ends_in_letter(w[:-1])]
        plain = [w for w in (new.difference(marked) | {w[:-1] for w in marked} | {",", "."}) if w not in self.known]
        for word, found in zip(plain, self.tokenizer.encode_batch_fast(plain, add_special_tokens=False), strict=True):
            self.known[word] = np.array(found.ids, "<u4").tobytes()
        for word in marked:
            self.known[word] = self.known[word[:-1]] + self.known[word[-1]]
        return b"".join(map(self.known.__getitem__, words))


class Piece(NamedTuple):
    """Neighbouring tokens of one document: its number in the batch order, where the piece starts
    in it, the ids as bytes, and the tokens of the whole document."""

    doc: object
    start: int
    ids: bytes
    total: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        """The first ``at`` tokens and the rest."""
        return self._replace(ids=self.ids[: 4 * at]), self._replace(ids=self.ids[4 * at :], start=self.start + at)


def difference(lengths: list[int], windows: int) -> list[list[int]]:
    """Deals items to ``windows`` groups of nearly equal sums; returns the items of each group."""
    heap = []
    for k, length in enumerate(lengths):
        sums = np.zeros(windows, np.int64)
        sums[0] = length
        heap.append((-length, k, sums, [[k]] + [[] for _ in range(windows - 1)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, k, sums, groups = heapq.heappop(heap)
        _, _, other, more = heapq.heappop(heap)
        sums, groups = sums + other[::-1], [a + b for a, b in zip(groups, reversed(more), strict=True)]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), k, sums, [groups[i] for i in order]))
    return heap[0][3]


def _take(pieces: list[Piece], tokens: int) -> tuple[list[Piece], list[Piece]]:
    """Parts a list of pieces so that the second part holds the last ``tokens`` tokens."""
    kept, taken = list(pieces), []
    while tokens > 0:
        last = kept.pop()
        if last.length > tokens:
            head, last = last.cut(last.length - tokens)
            kept.append(head)
        taken.append(last)
        tokens -= last.length
    return kept, taken[::-1]


def pack_tails(tails: list[Piece], window: int = WINDOW) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows made of the tails, and the pieces left that do not fill another one."""
    total = sum(t.length for t in tails)
    tails, rest = _take(tails, total % window)
    count = total // window
    if not count:
        return [], rest
    packed = [[tails[i] for i in group] for group in difference([t.length for t in tails], count)]
    spare: list[Piece] = []
    for k, pieces in enumerate(packed):
        if (over := sum(p.length for p in pieces) - window) > 0:
            packed[k], cut = _take(pieces, over)
            spare += cut
    for pieces in packed:
        if (room := window - sum(p.length for p in pieces)) > 0:
            spare, cut = _take(spare, room)
            pieces += cut
    return packed, rest


def pack(documents: Iterator[tuple[object, bytes]], window: int = WINDOW, block: int = BLOCK) -> Iterator[list[Piece]]:
    """Sequences, as lists of pieces, for documents given as ``(key, ids as bytes)``. All are full
    but for at most one of each smaller power of two at the end."""
    tails: list[Piece] = []
    for doc, ids in documents:
        whole = Piece(doc, 0, ids, len(ids) // 4)
        while whole.length >= window:
            full, whole = whole.cut(window)
            yield [full]
        if whole.length:
            tails.append(whole)
        if len(tails) >= block:
            packed, tails = pack_tails(tails, window)
            yield from packed
    packed, tails = pack_tails(tails, window)
    yield from packed
    while left := sum(t.length for t in tails):
        tails, last = _take(tails, 1 << (left.bit_length() - 1))
        yield last


@lru_cache(maxsize=2)
def _tokenizer(name: str) -> WordTokenizer:
    return WordTokenizer(SparkFiles.get(name))


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, id: str = "doc_id", text: str = "text", window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``,
    and the token ids as ``ids`` if asked for.

    A document is its token ids followed by ``end_id``; a null or empty text is that id alone, and
    rows that repeat an id are packed each on its own. Pieces of one ``sequence_id`` follow each
    other by ``offset`` without a gap. Sequence ids come from the partition number, so running a
    lost task again gives the same rows."""
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back()  # what earlier stages left in this worker
        tokenizer, sequence = _tokenizer(name), TaskContext.get().partitionId() << 36
        documents = ((key.as_py(), tokenizer.encode(value.as_py() or "") + end) for batch in batches for key, value in zip(batch.column(0), batch.column(1), strict=True))
        rows: list[tuple] = []
        held = 0

        def table() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) if rows else [[]] * len(types)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], names=list(types))

        for pieces in pack(documents, window):
            offset = 0
            for p in pieces:
                rows.append((p.doc, p.start, p.length, zlib.crc32(p.ids), p.total, sequence, offset) + ((np.frombuffer(p.ids, "<i4"),) if with_ids else ()))
                offset += p.length
            sequence += 1
            held += offset
            if len(rows) >= ROWS or (with_ids and held >= IDS):
                yield table()
                rows.clear()
                held = 0
        yield table()
        tokenizer.forget()  # the worker lives on beside later stages
        give_back()

    key = docs.schema[id].dataType
    from pyspark.sql.pandas.types import to_arrow_type

    types = {"doc_id": to_arrow_type(key)} | dict.fromkeys(("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"), pa.int64())
    if with_ids:
        types["ids"] = pa.list_(pa.int32())
    schema = f"doc_id {key.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long" + ", ids array<int>" * with_ids
    return docs.select(id, text).mapInArrow(run, schema)
