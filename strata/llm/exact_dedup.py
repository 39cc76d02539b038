"""Exact deduplication of a new batch against immutable snapshots screened by binary-fuse filters.

A snapshot is a written table of distinct digests dealt into buckets, with one static filter per
bucket. Digests of a new batch are first grouped among themselves, so a text that makes up a third
of the batch is one row from there on. Each bucket of these is screened by the bucket's filter:
texts it rules out are new, and only the rest meet the exact bucket, where all bytes of the
SHA-256 digest are compared. Texts themselves are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.id_bitmap import part_by_ids
from strata.llm.words import mix
from strata.sources.workspace import new_workspace

#: Digests in one bucket of a snapshot, about; its filter then takes some 10 MB while it is built.
BUCKET_DIGESTS = 200_000


def normalised(text: str | Column) -> Column:
    """The text with each run of blanks replaced by one space; a null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


class BinaryFuse:
    """A static set of 64-bit keys that answers membership with no false negative and about
    0.4 percent false positives, in some 9 to 10 bits a key (3-wise binary fuse filter)."""

    def __init__(self, seed: int, segment: int, cells: np.ndarray):
        self.seed, self.segment, self.cells = seed, segment, cells

    @staticmethod
    def _places(keys: np.ndarray, seed: int, segment: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Three cells in neighbouring segments and an 8-bit fingerprint for each key."""
        h = mix(keys + np.uint64(seed))
        starts = np.uint64(size // segment - 2)
        first = ((h >> np.uint64(32)) * starts) >> np.uint64(32)
        low = mix(h)
        inner = np.stack([low, low >> np.uint64(20), low >> np.uint64(40)]) & np.uint64(segment - 1)
        cells = (first + np.arange(3, dtype=np.uint64)[:, None]) * np.uint64(segment) + inner
        return cells.astype(np.int64), (h & np.uint64(255)).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> BinaryFuse:
        """Peels keys that own a cell, all at once in each pass, then fills cells in reverse."""
        keys = np.unique(keys.astype(np.uint64))
        n = max(len(keys), 1)
        segment = 1 << max(2, int(np.log2(n) / np.log2(3.33) + 2.25))
        for attempt in range(1, 100):
            factor = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 3))) * (1 + attempt // 5 * 0.1)
            size = max(3, int(np.ceil(n * factor / segment)) + 2) * segment
            places, prints = cls._places(keys, attempt, segment, size)
            count = np.bincount(places.ravel(), minlength=size)
            owner = np.zeros(size, np.int64)  # xor of the keys still in a cell: the key itself once it is alone
            np.bitwise_xor.at(owner, places.ravel(), np.tile(np.arange(len(keys)), 3))
            left, order = np.ones(len(keys), bool), []
            while True:
                own = np.flatnonzero(count == 1)
                who, at = np.unique(owner[own], return_index=True)
                if not len(who):
                    break
                order.append((who, own[at]))
                left[who] = False
                gone = places[:, who]
                np.subtract.at(count, gone.ravel(), 1)
                np.bitwise_xor.at(owner, gone.ravel(), np.tile(who, 3))
            if not left.any():
                break
        else:
            raise RuntimeError("no filter found for these keys")
        cells = np.zeros(size, np.uint8)
        for who, own in reversed(order):
            cells[own] = 0
            cells[own] = prints[who] ^ np.bitwise_xor.reduce(cells[places[:, who]], axis=0)
        return cls(attempt, segment, cells)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        places, prints = self._places(keys.astype(np.uint64), self.seed, self.segment, len(self.cells))
        return np.bitwise_xor.reduce(self.cells[places], axis=0) == prints

    def dump(self) -> bytes:
        return np.array([self.seed, self.segment], np.int64).tobytes() + self.cells.tobytes()

    @classmethod
    def load(cls, data: bytes) -> BinaryFuse:
        seed, segment = np.frombuffer(data[:16], np.int64)
        return cls(int(seed), int(segment), np.frombuffer(data, np.uint8, offset=16))


def _keys(digests: pd.Series) -> np.ndarray:
    """The first 64 bits of each digest."""
    return np.frombuffer(b"".join(x[:8] for x in digests), np.uint64)


def _filter_of_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"bucket": rows["bucket"].iloc[:1], "filter": [BinaryFuse.build(_keys(rows["digest"])).dump()]})


def _screen_bucket(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    known = BinaryFuse.load(filters["filter"].iloc[0]).holds(_keys(rows["digest"])) if len(filters) and len(rows) else np.zeros(len(rows), bool)
    return rows.assign(maybe=known)


@dataclass
class Snapshot:
    """Distinct digests ``(bucket, digest, keep_id, copies)`` and a filter for each bucket."""

    digests: DataFrame
    filters: DataFrame
    buckets: int


def group_digests(rows: DataFrame) -> DataFrame:
    """``(digest, keep_id, copies)`` of rows ``(digest, id)``: the smallest id and the count of
    each digest, summed up within every task before the shuffle."""
    return rows.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count("*").alias("copies"))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket")


def write_snapshot(groups: DataFrame, path: str) -> Snapshot:
    """Writes grouped digests as an immutable snapshot under ``path`` with its filters."""
    spark = groups.sparkSession
    groups.write.parquet(f"{path}/groups")
    groups = spark.read.schema(groups.schema).parquet(f"{path}/groups")
    buckets = groups.count() // BUCKET_DIGESTS + 1
    digests = groups.select(_bucket(buckets), "*")
    digests.select("bucket", "digest").groupBy("bucket").applyInPandas(_filter_of_bucket, "bucket long, filter binary").write.parquet(f"{path}/filters")
    return Snapshot(digests, spark.read.schema("bucket long, filter binary").parquet(f"{path}/filters"), buckets)


def add_batch(snapshot: Snapshot, batch: DataFrame) -> DataFrame:
    """Groups of snapshot and batch together, ``(digest, keep_id, copies)``, for a batch grouped
    by ``group_digests``. A text that the snapshot holds keeps the snapshot's id, unless the
    batch brings a smaller one.

    A batch larger than the snapshot is dealt further: each bucket has several parts, and each
    part a copy of the bucket's filter."""
    parts = batch.count() // (BUCKET_DIGESTS * snapshot.buckets) + 1
    part = F.pmod(F.xxhash64("digest", F.lit("part")), F.lit(parts))
    dealt = batch.select((_bucket(snapshot.buckets) * parts + part).alias("bucket"), "*")
    filters = snapshot.filters.select(F.explode(F.sequence(F.col("bucket") * parts, F.col("bucket") * parts + parts - 1)).alias("bucket"), "filter")
    screened = dealt.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(
        _screen_bucket, "bucket long, digest binary, keep_id long, copies long, maybe boolean"
    )
    known = snapshot.digests.select("digest", F.col("keep_id").alias("old_id"), F.col("copies").alias("old_copies"))
    maybe = screened.where("maybe").select("digest", "keep_id", "copies")
    both = known.join(maybe, "digest", "full_outer").select(
        "digest", F.least("old_id", "keep_id").alias("keep_id"), (F.coalesce("old_copies", F.lit(0)) + F.coalesce("copies", F.lit(0))).alias("copies")
    )
    return both.unionByName(screened.where("not maybe").select("digest", "keep_id", "copies"))


def exact_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they agree after every run of blanks became one space; a null text
    counts as empty. The smallest id of equal texts stays. The table is taken as two arrivals:
    the lower half of the ids makes the snapshot, the upper half the new batch.

    Rows without an id are never the one that stays while an equal text has an id; if none has,
    they all stay. Rows that repeat an id count in ``group_size`` and share its verdict."""
    spark = docs.sparkSession
    path = new_workspace(spark, "exact-dedup")
    docs.select(F.col(id).cast("long").alias("id"), F.unhex(F.sha2(normalised(text), 256)).alias("digest")).write.parquet(f"{path}/digests")
    rows = spark.read.schema("id long, digest binary").parquet(f"{path}/digests")
    middle = rows.agg(F.expr("percentile_approx(id, 0.5, 1000)")).first()[0]
    early = F.coalesce(F.col("id") <= F.lit(middle).cast("long"), F.lit(True))
    snapshot = write_snapshot(group_digests(rows.where(early)), f"{path}/snapshot")
    groups = add_batch(snapshot, group_digests(rows.where(~early)))
    return rows.join(groups, "digest").select(
        F.col("id").alias("doc_id"), "keep_id", F.col("copies").alias("group_size"), F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, with their own columns only.

    Id and text together tell which rows go, so an id that repeats loses none of its other texts. Of
    rows that agree in both, one stays. A row without an id goes if an equal text has one."""
    spark, path = docs.sparkSession, new_workspace(docs.sparkSession, "drop-duplicates")
    rows = exact_duplicates(docs, id, text).groupBy(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__digest"))
    rows.agg(F.first("kept").alias("__kept"), F.count("*").alias("__rows")).where("NOT __kept OR __rows > 1").write.parquet(f"{path}/found")
    found = spark.read.schema("__id long, __digest string, __kept boolean, __rows long").parquet(f"{path}/found")
    maybe, stay = part_by_ids(docs, id, found.select("__id"))
    keyed = maybe.withColumn("__text", F.sha2(normalised(text), 256))
    same = F.col(id).cast("long").eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__digest"))
    out = keyed.join(found, same, "left_anti").drop("__text").unionAll(stay)
    if found.where("__kept").limit(1).count():
        out = out.unionAll(keyed.join(found.where("__kept"), same, "left_semi").dropDuplicates([id, "__text"]).drop("__text"))
    return out
