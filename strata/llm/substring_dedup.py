"""Removes passages that an earlier document already holds, found by difference-cover anchors.

A match is a window of ``length`` equal words. Only anchors are compared at first: shorter windows
that start at word numbers whose remainder by 7 is 0, 1 or 3. These remainders are a difference
cover: any two places can be moved on by the same 0 to 6 words so that both land on one. So every
match holds an anchor that starts at a covered place in both documents, and three sevenths of the
places suffice. Shared anchors are then extended to the whole windows around them, which decide.

Documents are dealt to chunks of bounded size. A chunk sends each fingerprint once, however often
its documents repeat it, and gets back only what others share; so a passage that stands in a third
of all documents costs one entry per chunk. Texts are shuffled once and used from there on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from strata.llm.words import Words, slices, text_bytes, words

PERIOD, COVER = 7, (0, 1, 3)

#: Bytes of text in a chunk of documents, and behind a bucket of fingerprints, about.
CHUNK_BYTES, BUCKET_BYTES = 6_000_000, 24_000_000

_NO_ID = np.iinfo(np.int64).max
_SENT = "bucket long, chunk long, keys binary, least binary, more binary"
_BACK = "chunk long, keys binary, least binary"


def _texts(table: pa.Table, id: str, text: str) -> Iterator[tuple[int, np.ndarray, Words, np.ndarray, np.ndarray]]:
    """First row, ids, words, bytes and edges of the texts of each slice of a chunk."""
    data, offsets = text_bytes(table[text].combine_chunks())
    ids = table[id].cast(pa.int64()).fill_null(_NO_ID).to_numpy()
    for a, b in slices(offsets):
        yield a, ids[a:b], words(data, offsets[a : b + 1]), data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]


def _anchors(found: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint, first word and document of the anchors at covered places."""
    at, doc = found.window_starts(size)
    covered = np.isin((at - found.first[doc]) % PERIOD, COVER)
    at, doc = at[covered], doc[covered]
    return found.windows(size)[at], at, doc


def _least_owner(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with the smallest owner of each and whether it has others."""
    order = np.argsort(keys, kind="stable")
    keys, owners = keys[order], owners[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
    if not len(first):
        return keys, owners, np.zeros(0, bool)
    least = np.minimum.reduceat(owners, first)
    return keys[first], least, np.maximum.reduceat(owners, first) > least


def _send(chunk: int, buckets: int, keys: np.ndarray, owners: np.ndarray, with_owner: bool) -> pa.Table:
    """One row for each bucket that the chunk's keys fall into."""
    keys, least, more = _least_owner(keys, owners)
    bucket = (keys >> np.uint64(40)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    parts = [x for x in np.split(order, cuts) if len(x)]
    return pa.table(
        {
            "bucket": pa.array([int(bucket[x[0]]) for x in parts], pa.int64()),
            "chunk": pa.array([chunk] * len(parts), pa.int64()),
            "keys": pa.array([keys[x].tobytes() for x in parts], pa.binary()),
            "least": pa.array([least[x].tobytes() if with_owner else b"" for x in parts], pa.binary()),
            "more": pa.array([np.packbits(more[x]).tobytes() for x in parts], pa.binary()),
        }
    )


def _answer(table: pa.Table) -> pa.Table:
    """For one bucket: tells each chunk which of its keys more than one document holds, and the
    smallest document that holds each."""
    keys = [np.frombuffer(x.as_py(), np.uint64) for x in table["keys"]]
    owners = [np.frombuffer(x.as_py(), np.int64) for x in table["least"]]
    owners = [o if len(o) else np.zeros(len(k), np.int64) for k, o in zip(keys, owners, strict=True)]
    more = [np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=len(k)).astype(bool) for k, x in zip(keys, table["more"], strict=True)]
    every = np.concatenate(keys)
    order = np.argsort(every, kind="stable")
    first = np.flatnonzero(np.r_[True, every[order][1:] != every[order][:-1]])
    size = np.diff(np.r_[first, len(every)])
    shared, least = np.empty(len(every), bool), np.empty(len(every), np.int64)
    shared[order] = np.repeat((size > 1) | np.logical_or.reduceat(np.concatenate(more)[order], first), size)
    least[order] = np.repeat(np.minimum.reduceat(np.concatenate(owners)[order], first), size)
    rows, at = [], 0
    with_owner = any(len(x.as_py()) for x in table["least"])
    for chunk, own in zip(table["chunk"].to_pylist(), keys, strict=True):
        hit = shared[at : at + len(own)]
        if hit.any():
            rows.append((chunk, own[hit].tobytes(), least[at : at + len(own)][hit].tobytes() if with_owner else b""))
        at += len(own)
    return pa.table([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.binary(), pa.binary()))], names=["chunk", "keys", "least"])


def _joined(answers: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(x.as_py(), kind) for x in answers[column])])


def _contains(ordered: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys are in a sorted, non-empty array."""
    return ordered[np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)] == keys


def _cut(data: np.ndarray, begin: int, end: int, starts: np.ndarray, gone: np.ndarray) -> str:
    """Bytes ``begin`` to ``end`` without some of the words that start there; the blanks after a
    removed word go with it."""
    edges = np.flatnonzero(np.diff(np.r_[False, gone, False]))
    kept, at, starts = [], begin, np.r_[starts, end]
    for a, b in zip(edges[::2], edges[1::2], strict=True):
        kept.append(data[at : starts[a]])
        at = starts[b]
    return np.concatenate([*kept, data[at:end]]).tobytes().decode()


def remove_repeated_passages(docs: DataFrame, length: int = 13, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, all columns, with repeated passages cut from ``text``, and the columns
    ``n_words`` (of the given text) and ``n_removed``.

    A word goes if a window of ``length`` words covers it that also stands in a document with a
    smaller id. All windows are judged on the texts as given. Kept words, and the blanks after
    them, stay as they are. ``length`` must be over 7. Ids are whole numbers; a row without id
    counts as the last of all, and rows with the same id never take words from each other. A null
    text has no words and stays null. Columns named like the new ones are replaced."""
    if length <= PERIOD:
        raise ValueError(f"a match needs more than {PERIOD} words")
    anchor = length - PERIOD + 1
    docs = docs.drop("n_words", "n_removed")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks, buckets = size // CHUNK_BYTES + 1, size // BUCKET_BYTES + 1
    dealt = docs.withColumn("__chunk", F.pmod(F.xxhash64(F.col(id), F.octet_length(text)), F.lit(chunks))).groupBy("__chunk")

    def send_anchors(key: tuple, table: pa.Table) -> pa.Table:
        parts = [(h, ids[doc]) for _, ids, found, _, _ in _texts(table, id, text) for h, _, doc in [_anchors(found, anchor)]]
        return _send(key[0].as_py(), buckets, np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]), with_owner=False)

    def send_windows(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        shared = np.sort(_joined(answers, "keys", np.uint64))
        keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, ids, found, _, _ in _texts(table, id, text) if len(shared) else ():
            h, at, _ = _anchors(found, anchor)
            hit = at[_contains(shared, h)]
            near = np.zeros(len(found.hash) + 1, np.int32)  # a window holds an anchor that starts in its first 7 words
            np.add.at(near, np.maximum(hit - PERIOD + 1, 0), 1)
            np.add.at(near, hit + 1, -1)
            start, doc = found.window_starts(length)
            wanted = np.cumsum(near)[start] > 0
            keys.append(found.windows(length)[start[wanted]])
            owners.append(ids[doc[wanted]])
        return _send(key[0].as_py(), buckets, np.concatenate(keys), np.concatenate(owners), with_owner=True)

    def remove(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        shared, least = _joined(answers, "keys", np.uint64), _joined(answers, "least", np.int64)
        order = np.argsort(shared)
        shared, least = shared[order], least[order]
        n_words, n_removed, texts = np.zeros(len(table), np.int64), np.zeros(len(table), np.int64), {}
        for a, ids, found, data, edge in _texts(table, id, text):
            n_words[a : a + len(ids)] = np.diff(found.first)
            start, doc = found.window_starts(length)
            if not len(shared) or not len(start):
                continue
            place = np.minimum(np.searchsorted(shared, h := found.windows(length)[start]), len(shared) - 1)
            start = start[(shared[place] == h) & (least[place] < ids[doc])]
            cover = np.zeros(len(found.hash) + 1, np.int32)
            np.add.at(cover, start, 1)
            np.add.at(cover, start + length, -1)
            gone = np.cumsum(cover)[:-1] > 0
            total = np.r_[0, np.cumsum(gone)]
            n_removed[a : a + len(ids)] = removed = total[found.first[1:]] - total[found.first[:-1]]
            for k in np.flatnonzero(removed):
                own = slice(found.first[k], found.first[k + 1])
                texts[a + int(k)] = _cut(data, edge[k], edge[k + 1], found.start[own], gone[own])
        if texts:
            column = table[text].to_pylist()
            for k, value in texts.items():
                column[k] = value
            table = table.set_column(table.column_names.index(text), text, pa.array(column, table[text].type))
        return table.drop_columns(["__chunk"]).append_column("n_words", pa.array(n_words)).append_column("n_removed", pa.array(n_removed))

    back = lambda sent: sent.groupBy("bucket").applyInArrow(_answer, _BACK).groupBy("chunk")
    anchors = back(dealt.applyInArrow(send_anchors, _SENT))
    windows = back(dealt.cogroup(anchors).applyInArrow(send_windows, _SENT))
    schema = StructType([*docs.schema.fields, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return dealt.cogroup(windows).applyInArrow(remove, schema)
