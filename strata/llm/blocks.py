"""Corpus-wide values for what blocks of documents hold, such as how often a word occurs at all.

Documents are encoded in blocks of bounded size. A block lists each of its distinct keys once and
refers to them by place, so a key that is frequent everywhere costs one row for each block. Only
these rows are shuffled by key; the values found go back to their blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text in a block, in characters. A longer text is a block of its own.
BLOCK = 8 << 20


def in_blocks(batches: Iterator[pa.RecordBatch], size: int = BLOCK) -> Iterator[tuple[int, list[list]]]:
    """Gathers rows, whose first column is the text, to blocks: a number unique to the task and
    place, and the values of each column. A null text counts as empty."""
    block, rows, held = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        for text, *others in zip(*batch.columns, strict=True):
            text = text.as_py() or ""
            rows.append([text, *(x.as_py() for x in others)])
            held += len(text)
            if held >= size:
                yield block, list(map(list, zip(*rows, strict=True)))
                block, rows, held = block + 1, [], 0
    if rows:
        yield block, list(map(list, zip(*rows, strict=True)))


def block_keys(blocks: DataFrame, keys: str, *columns: str) -> DataFrame:
    """``block, pos, key`` and the columns' values: a row for each distinct key of each block."""
    return blocks.select("block", F.posexplode(F.arrays_zip(F.col(keys).alias("key"), *columns)).alias("pos", "entry")).select("block", "pos", "entry.*")


def with_values(blocks: DataFrame, keys: DataFrame, found: DataFrame, *columns: str) -> DataFrame:
    """The blocks with ``found``, which holds the ``columns`` of the table ``found`` for each of the
    block's keys; ``values_of`` puts them in order. ``found`` has a row for every ``key``."""
    entries = keys.select("block", "pos", "key").join(found, "key").groupBy("block").agg(F.collect_list(F.struct("pos", *columns)).alias("found"))
    return blocks.join(entries, "block", "left")


def values_of(found: pa.ListScalar, column: str) -> np.ndarray:
    """One column's values for a block's keys, in the order of the keys; a block may have none."""
    if found.values is None:
        return np.zeros(0, np.int64)
    fields = dict(zip((f.name for f in found.values.type), found.values.flatten(), strict=True))
    values = fields[column].to_numpy()
    out = np.empty_like(values)
    out[fields["pos"].to_numpy()] = values
    return out
