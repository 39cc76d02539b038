"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Each document gets the size of its set of word shingles, a fingerprint of the whole set and a
   MinHash signature. Documents with equal sets form one class, which its smallest id stands for.
2. Classes that agree on a band of the signature are candidates. Their signatures are compared a
   batch of values at a time, and a pair is given up as soon as the posterior probability that its
   similarity reaches the threshold falls under the chosen miss probability.
3. The survivors' clusters are verified exactly: shared shingles of all members of a cell are
   counted at once by matrix products.

Pairs are never written out. A cell of candidates reports a star of links for each connected part
it finds, so links grow with the members, not with their square. Groups over ``CELL`` members are
dealt to cells that hold two parts of the group each, so that every two members still meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.id_bitmap import part_by_ids
from strata.llm.worker_memory import give_back
from strata.llm.words import mix, slices, text_bytes, words
from strata.sources.workspace import new_workspace

#: Values of a signature, and the chance at which two sets at the threshold may share no band.
VALUES, UNSEEN = 80, 3e-5

#: Signature values compared at a time, and the chance at which a true pair may be given up.
BATCH, MISS = 16, 1e-5

#: Members of one part of a group; a cell holds two parts at most.
CELL = 256


def banding(percent: int) -> tuple[int, int, int]:
    """Bands, values in each, and values of the whole signature for a threshold: the longest bands
    of which enough fit into ``VALUES``, or more values if even bands of one do not."""
    for rows in range(8, 0, -1):
        apart = 1 - (percent / 100) ** rows
        bands = int(np.ceil(np.log(UNSEEN) / np.log(apart))) if apart > 0 else 1
        if bands * rows <= VALUES:
            return bands, rows, VALUES
    return bands, 1, -(-bands // BATCH) * BATCH


def _shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order, and where each text's begin (one entry more).
    A text with fewer words than ``size`` has all of them as its one shingle."""
    found = words(data, offsets, fold_case=True)
    at, doc = found.window_starts(size)
    keys = found.windows(size)[at]
    counts = np.diff(found.first)
    for k in range(1, size):
        short = np.flatnonzero(counts == k)
        if len(short):
            keys, doc = np.r_[keys, found.windows(k)[found.first[short]] + np.uint64(k)], np.r_[doc, short]
    order = np.lexsort((keys, doc))
    keys, doc = keys[order], doc[order]
    new = np.r_[True, (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])][: len(keys)]
    return keys[new], np.searchsorted(doc[new], np.arange(len(offsets)))


def _sketch(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Size, fingerprint, band keys and signature of each document's shingle set."""
    n_bands, rows, values = banding(percent)
    factors = mix(np.arange(1, values + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for a, b in slices(offsets):
            keys, first = _shingles(data, offsets[a : b + 1], size)
            count = np.diff(first)
            full = np.flatnonzero(count)
            signature = np.zeros((b - a, values), np.uint32)
            one, two = np.zeros(b - a, np.uint64), np.zeros(b - a, np.uint64)
            if len(full):
                start = first[:-1][full]
                for k, factor in enumerate(factors):
                    signature[full, k] = np.minimum.reduceat(((keys * factor) >> np.uint64(32)).astype(np.uint32), start)
                one[full], two[full] = np.add.reduceat(mix(keys), start), np.add.reduceat(mix(keys ^ factors[0]), start)
            bands = np.zeros((b - a, n_bands), np.uint64)
            for r in range(rows):
                bands = mix(bands + signature[:, r : n_bands * rows : rows])
            bands = mix(bands + np.arange(n_bands, dtype=np.uint64))
            width = 2 * values
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0)[a:b],
                    pa.array(count.astype(np.int64)),
                    pa.array(one.view(np.int64)),
                    pa.array(two.view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(0, (b - a + 1) * n_bands, n_bands, dtype=np.int32), bands.view(np.int64).ravel()),
                    pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), b - a, [None, pa.py_buffer(signature.astype(np.uint16).tobytes())]).cast(pa.binary()),
                ],
                names=["id", "n_shingles", "one", "two", "bands", "signature"],
            )
    give_back()


def least_matches(percent: int, miss: float = MISS) -> list[int]:
    """For each batch of signature values seen, the fewest matches with which a pair goes on.

    With a uniform prior, ``m`` matches among ``n`` values leave the similarity a Beta(m + 1,
    n - m + 1) posterior; a pair goes on while the part over the threshold is ``miss`` or more."""
    grid = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(BATCH, banding(percent)[2] + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(grid) + (n - m) * np.log1p(-grid)
            mass = np.exp(log - log.max())
            if mass[grid >= percent / 100].sum() >= miss * mass.sum():
                out.append(m)
                break
    return out


def _parts(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of the connected part of each of ``n`` nodes, for links a-b."""
    part = np.arange(n)
    while True:
        before = part.copy()
        low = np.minimum(part[a], part[b])
        np.minimum.at(part, part[a], low)
        np.minimum.at(part, part[b], low)
        part = part[part]
        if (part == before).all():
            return part


def _cells(batches: Iterator[pa.RecordBatch], compare: Callable) -> Iterator[pa.RecordBatch]:
    """Runs ``compare`` over whole cells of rows sorted by cell; links each node to the first of
    its part. A cell cut by the end of a batch waits for the rest of it."""
    rest: pa.Table | None = None

    def links(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        part = _parts(len(table), *compare(table))
        moved = np.flatnonzero(part != np.arange(len(part)))
        ids = table["id"].to_numpy()
        return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[part[moved]])], names=["a", "b"])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        cell = table["cell"].to_numpy()
        cut = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
        rest = table.slice(cut)
        if cut:
            yield links(table.slice(0, cut))
    if rest is not None and len(rest):
        yield links(rest)


def _meet(side_a: np.ndarray, side_b: np.ndarray) -> np.ndarray:
    """Whether two members are to be compared in this cell: all in a cell of one part (side 2),
    those of different parts elsewhere."""
    return (side_a == 2) | (side_a != side_b)


def _compare_signatures(table: pa.Table, least: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows in one cell that pass every batch of signature values."""
    cell, side = table["cell"].to_numpy(), table["side"].to_numpy()
    signature = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(len(table), -1)
    found = [(np.zeros(0, int), np.zeros(0, int))]
    for step in range(1, len(table)):
        same = cell[:-step] == cell[step:]
        if not same.any():
            break
        a = np.flatnonzero(same & _meet(side[:-step], side[step:]))
        matches = np.zeros(len(a), int)
        for k, fewest in enumerate(least):
            values = slice(k * BATCH, (k + 1) * BATCH)
            matches += (signature[a, values] == signature[a + step, values]).sum(axis=1)
            a, matches = a[matches >= fewest], matches[matches >= fewest]
        found.append((a, a + step))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _compare_sets(table: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows in one cell whose shingle sets are similar enough, by exact counts."""
    cell, side = table["cell"].to_numpy(), table["side"].to_numpy()
    edges = np.r_[0, np.flatnonzero(np.diff(cell)) + 1, len(cell)]
    found = [(np.zeros(0, int), np.zeros(0, int))]
    for first, last in zip(edges[:-1], edges[1:], strict=True):
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"].slice(first, last - first)]
        n, size = len(sets), np.array([len(s) for s in sets])
        row = np.repeat(np.arange(n), size)
        _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = times > 1
        row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        both, width = np.zeros((n, n), np.float32), 4096
        for low in range(0, int(shared.sum()), width):
            a, b = np.searchsorted(column, [low, low + width])
            block = np.zeros((n, width), np.float32)
            block[row[a:b], column[a:b] - low] = 1
            both += block @ block.T
        both = both.astype(np.int64)
        alike = 100 * both >= percent * (size[:, None] + size - both)
        own = side[first:last]
        a, b = np.nonzero(np.triu(alike & _meet(own[:, None], own), 1))
        found.append((first + a, first + b))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _dealt(members: DataFrame) -> DataFrame:
    """Deals members ``(group, members, id, ...)`` to cells; ``members`` counts those of the group."""
    parts = F.ceil(F.col("members") / CELL).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    out = members.withColumn("parts", parts).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    out = out.withColumn("cell", F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")))
    side = F.when(F.col("own") == F.col("other"), 2).otherwise((F.col("own") > F.col("other")).cast("int"))
    return out.withColumn("side", side).drop("group", "members", "parts", "own", "other")


def _linked(cells: DataFrame, compare: Callable) -> DataFrame:
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(partial(_cells, compare=compare), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked whose sets of ``shingle`` neighbouring words (A to Z in lower case) have
    an intersection of at least ``percent`` percent of their union. ``component_id`` is the
    smallest id that links lead to, and that document is kept. A text with fewer words is one
    shingle; one without words is linked with nothing. Ids are whole numbers; rows without an id
    are linked with nothing and kept. Rows that repeat an id share their verdict if their texts do."""
    spark, path = docs.sparkSession, new_workspace(docs.sparkSession, "near-dedup")
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    schema = "id long, n_shingles long, one long, two long, bands array<long>, signature binary"
    texts.mapInArrow(partial(_sketch, size=shingle, percent=percent), schema).write.parquet(f"{path}/sketches")
    sketches = spark.read.schema(schema).parquet(f"{path}/sketches")

    named = sketches.where("id IS NOT NULL AND n_shingles > 0")
    classes = named.groupBy("one", "two").agg(F.min("id").alias("first"))
    heads = classes.select(F.col("first").alias("id"))
    banded = named.select("id", F.explode("bands").alias("group")).join(heads, "id", "left_semi")
    groups = banded.groupBy("group").agg(F.count("*").alias("members")).where("members > 1")
    candidates = _dealt(banded.join(groups, "group")).join(named.select("id", "signature"), "id")
    rough = connected_components(_linked(candidates, partial(_compare_signatures, least=least_matches(percent))))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(3))
            for a, b in slices(offsets):
                keys, first = _shingles(data, offsets[a : b + 1], shingle)
                own = pa.array([keys[i:j].tobytes() for i, j in zip(first[:-1], first[1:], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([*(batch.column(k)[a:b] for k in range(3)), own], names=["group", "members", "id", "shingles"])

    clusters = rough.join(rough.groupBy("component").agg(F.count("*").alias("members")), "component")
    clusters = clusters.select(F.col("component").alias("group"), "members", F.col("node").alias("id"))
    members = clusters.join(part_by_ids(texts, "id", clusters.select("id"))[0], "id").select("group", "members", "id", "text").mapInArrow(sets, "group long, members long, id long, shingles binary")
    linked = connected_components(_linked(_dealt(members), partial(_compare_sets, percent=percent)))

    component = F.when(F.col("id").isNull() | (F.col("n_shingles") == 0), F.col("id")).otherwise(F.coalesce("component", "first"))
    return (
        sketches.select("id", "n_shingles", "one", "two")
        .join(classes, ["one", "two"], "left")
        .join(linked.withColumnRenamed("node", "first"), "first", "left")
        .select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _number_rows(docs: DataFrame, id: str, text: str) -> DataFrame:
    """``docs`` with ``__row``, which is the id. Where an id repeats (``__id``), one of its texts keeps it and the
    others get a number over 2^62 made from id and text."""
    path = new_workspace(docs.sparkSession, "repeated-ids")
    own = F.xxhash64(F.col(id).cast("long"), text)
    ids = docs.select(F.col(id).cast("long").alias("__id"), own.alias("own")).where("__id IS NOT NULL").groupBy("__id")
    ids.agg(F.count("*").alias("n"), F.min("own").alias("__first")).where("n > 1").select("__id", "__first").write.parquet(path)
    repeated = docs.sparkSession.read.schema("__id long, __first long").parquet(path)
    keyed = docs.withColumns({"__row": F.col(id).cast("long"), "__own": own}).join(repeated, F.col("__row") == F.col("__id"), "left")
    other = F.col("__own").bitwiseAND((1 << 62) - 1) + (1 << 62)
    return keyed.withColumn("__row", F.when(F.col("__own") != F.col("__first"), other).otherwise(F.col("__row"))).drop("__own", "__first")


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, one of each group, with their own columns only.

    Rows that share an id are told apart by their texts, so an id that repeats loses none of its other
    texts. Of rows that agree in both, one stays."""
    keyed = _number_rows(docs, id, text)
    gone = near_duplicates(keyed, shingle, percent, "__row", text).where("not kept").select(F.col("doc_id").alias("__gone")).distinct()
    path = new_workspace(docs.sparkSession, "near-copies")
    gone.write.parquet(path)
    gone = docs.sparkSession.read.schema("__gone long").parquet(path)
    maybe, stay = part_by_ids(keyed, "__row", gone)
    stay = stay.unionAll(maybe.join(gone, F.col("__row") == F.col("__gone"), "left_anti"))
    if keyed.where("__id IS NOT NULL").limit(1).count():
        stay = stay.where("__id IS NULL").unionAll(stay.where("__id IS NOT NULL").dropDuplicates(["__row"]))
    return stay.drop("__id", "__row")
