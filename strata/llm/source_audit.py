"""How far the sources of each language differ in their words: an audit from one pass over the texts.

The texts are indexed in memory, block by block:

1. A task counts the terms of its documents for each language and source. When its postings fill
   the memory set aside, they leave as one run in term order, and an empty block is begun. A hot
   source or word therefore costs one row for each run, however often it occurs.
2. Runs are dealt to shards by language and term. Spark's sort merges those of a shard, spilled ones
   through a heap, and one streaming pass adds up neighbouring rows to frequencies.
3. A source's share of a term is smoothed, so two sources differ even in terms that neither has. That
   part follows from totals alone. Terms that one of them has are corrected from a tally of its
   shares, terms that both have while the frequencies stream by, a term at a time.

All shares and distances are whole numbers, so results do not depend on the order of summing.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.workspace import new_workspace

#: Postings that a task holds before they leave as a run (some 250 MB), and bytes of a text that are
#: split into terms at once.
POSTINGS, SLICE = 1_000_000, 1 << 22

#: A term is a longest run of ASCII letters, of which A to Z are lower-cased, and other characters.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 else 32 for c in range(256))

_RUN = "lang string, term string, source string, n long, docs long"
_FREQUENCY = "lang string, term string, source string, n long, lang_n long"


def _terms(text: str) -> Iterator[list[bytes]]:
    """The terms of a text, slice by slice."""
    data, at = text.encode().translate(_FOLD), 0
    while at < len(data):
        end = data.find(b" ", at + SLICE)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def _run(counts: dict[tuple, Counter], docs: dict[tuple, Counter]) -> Iterator[pa.RecordBatch]:
    """The postings of a block in the order of language, source and term."""
    for key in sorted(counts):
        terms = sorted(counts[key])
        for k in range(0, len(terms), 50_000):
            part = terms[k : k + 50_000]
            columns = [pa.array([key[0]] * len(part)), pa.array(part, pa.binary()).cast(pa.string()), pa.array([key[1]] * len(part))]
            columns += [pa.array(list(map(found[key].__getitem__, part)), pa.int64()) for found in (counts, docs)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "term", "source", "n", "docs"])


def index_blocks(batches: Iterator[pa.RecordBatch], postings: int = POSTINGS) -> Iterator[pa.RecordBatch]:
    """Counts the terms of ``lang, source, text`` rows in memory and lets them go as sorted runs."""
    counts, docs, held = defaultdict(Counter), defaultdict(Counter), 0
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            own, seen = counts[lang, source], set()
            held -= len(own)
            for terms in _terms(text):
                own.update(terms)
                seen.update(terms)
            docs[lang, source].update(seen)
            held += len(own)
            if held >= postings:
                yield from _run(counts, docs)
                counts, docs, held = defaultdict(Counter), defaultdict(Counter), 0
    yield from _run(counts, docs)


def _changes(table: pa.Table, names: list[str]) -> np.ndarray:
    """Rows at which one of the columns differs from the row before; the first row is one."""
    new = np.zeros(len(table), bool)
    new[:1] = True
    for name in names:
        column = table[name]
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(new)


def _whole_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of sorted rows in which no term is cut: the last term waits for the next batch."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if held and len(_changes(pa.concat_tables([held[-1].slice(len(held[-1]) - 1), table.slice(0, 1)]), ["lang", "term"])) == 1:
            last = int(_changes(table, ["lang", "term"])[-1])
            if last == 0:  # the whole batch is one term, which is still going on
                held.append(table)
                continue
        else:
            last = int(_changes(table, ["lang", "term"])[-1])
        yield pa.concat_tables([*held, table.slice(0, last)]).combine_chunks()
        held = [table.slice(last)]
    if held:
        yield pa.concat_tables(held).combine_chunks()


def _merge_runs(least_docs: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_terms(batches):
            if not len(table):
                continue
            term, entry = _changes(table, ["lang", "term"]), _changes(table, ["lang", "term", "source"])
            n, docs = table["n"].to_numpy(), table["docs"].to_numpy()
            of = np.searchsorted(term, entry, side="right") - 1
            kept = np.add.reduceat(docs, term)[of] >= least_docs
            out = table.select(["lang", "term", "source"]).take(entry[kept])
            out = out.append_column("n", pa.array(np.add.reduceat(n, entry)[kept])).append_column("lang_n", pa.array(np.add.reduceat(n, term)[of][kept]))
            yield from out.combine_chunks().to_batches()

    return merge


def term_frequencies(docs: DataFrame, least_docs: int = 10) -> DataFrame:
    """``lang, term, source, n, lang_n``: occurrences in each source, and in all of the language, of
    the terms that at least ``least_docs`` documents of the language hold."""
    # Terms come first in the order, as their first bytes mostly decide a comparison.
    runs = docs.select("lang", "source", "text").mapInArrow(index_blocks, _RUN)
    return runs.repartition("lang", "term").sortWithinPartitions("term", "lang", "source").mapInArrow(_merge_runs(least_docs), _FREQUENCY)


def _share(count: str, total: str) -> Column:
    """A smoothed share of all occurrences, in billionths and at least 1, by exact arithmetic."""
    return F.expr(f"1 + CAST(({count} + 2) AS DECIMAL(20, 0)) * 1000000000 DIV ({total} + 2 * terms)")


def _distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) DIV ({p} + {q})")


def _shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a pair's distance changes by for terms that both sources have, summed for each table."""

    def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    for table in _whole_terms(batches):
        edges = np.r_[_changes(table, ["lang", "term"]), len(table)]
        end = np.repeat(edges[1:], np.diff(edges))
        lang, source = (table[c].combine_chunks().dictionary_encode() for c in ("lang", "source"))
        lang, source = (c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in (lang, source))
        code, names = source.indices.to_numpy().astype(np.int64), len(source.dictionary)
        own = lang.indices.to_numpy().astype(np.int64)
        p, p0 = table["p"].to_numpy(), table["p0"].to_numpy()
        for step in range(1, int(np.diff(edges).max(initial=0))):
            a = np.flatnonzero(np.arange(len(end)) + step < end)
            b = a + step
            change = distance(p[a], p[b]) - distance(p[a], p0[b]) - distance(p0[a], p[b]) + distance(p0[a], p0[b])
            pair = (own[a] * names + code[a]) * names + code[b]
            order = np.argsort(pair, kind="stable")
            pair, first = np.unique(pair[order], return_index=True)
            columns = [lang.dictionary.take(pa.array(pair // names**2)), source.dictionary.take(pa.array(pair // names % names)), source.dictionary.take(pa.array(pair % names))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.add.reduceat(change[order], first))], names=["lang", "source", "item", "value"])


def audit_sources(docs: DataFrame, least_docs: int = 10, top: int = 10, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """``lang, source, part, item, value, rank``: for each source of a language its distance to every
    other source (part ``pair``), and the ``top`` terms that set it apart from the language as a whole
    (part ``term``). Greater values come first, equal ones in the order of the item's bytes.

    Nulls count as empty text. A group without a term of its own still has distances, which are 0 if
    the language keeps no term at all. Repeated rows count as often as they occur; other columns are
    not read. An empty table gives no rows. The result has a row for each pair of sources."""
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    root = new_workspace(spark, "source-audit")
    term_frequencies(docs, least_docs).write.parquet(f"{root}/frequencies")
    found = spark.read.schema(_FREQUENCY).parquet(f"{root}/frequencies")

    languages = found.groupBy("lang").agg(F.countDistinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    groups = docs.select("lang", "source").distinct().join(found.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    groups = groups.join(languages, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
    groups = groups.withColumn("p0", F.when(F.col("terms") > 0, _share("0", "total")).otherwise(1))
    # Every distance needs the sources' totals. As a table they are added up once, not in each branch of one huge plan.
    groups.write.parquet(f"{root}/groups")
    groups = spark.read.schema(groups.schema).parquet(f"{root}/groups")
    entries = found.join(groups, ["lang", "source"]).withColumns({"p": _share("n", "total"), "q": _share("lang_n", "lang_total")})

    telling = entries.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance("p", "q").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    telling = telling.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    other = groups.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0"))
    neither = groups.join(other, "lang").where("source <> item").select("lang", "source", "item", (F.col("terms") * _distance("p0", "q0")).alias("value"))
    tallies = entries.groupBy("lang", "source", "p", "p0").agg(F.count("*").alias("times"))
    one = tallies.join(other, "lang").where("source <> item").groupBy("lang", "source", "item")
    one = one.agg(F.sum(F.col("times") * (_distance("p", "q0") - _distance("p0", "q0"))).alias("value"))
    by_term = entries.select("lang", "term", "source", "p", "p0").repartition("lang", "term").sortWithinPartitions("term", "lang", "source")
    both = by_term.mapInArrow(_shared_terms, "lang string, source string, item string, value long")
    sides = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    either = one.unionAll(both).select("lang", sides.alias("pair"), "value").select("lang", "pair.source", "pair.item", "value")
    pairs = neither.unionAll(either).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return pairs.unionAll(telling)
