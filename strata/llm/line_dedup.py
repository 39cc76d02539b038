"""Removes lines that repeat an earlier line, give or take one word in eight, by their rarest words.

The distance of two lines is the number of words to change, add or leave out, and the bound grows
with the longer line. Lines within ``k`` words of each other share one of their ``k + 1`` rarest
words, whatever order stands for rarity, so only lines that do are compared and no near line is
missed. Rarity is read from a sample, which decides about the cost and not about the result.

Lines are compared twice. At first a line is only its length and a sketch of 128 bits, in which an
edit flips two bits at most; this leaves few lines. Those are then compared word by word, each word
being one character of a string, under two independent codes of 20 bits. Both times a line looks
for one partner and stops there, so pairs are never written out and a large group of near copies
is soon done. Everything is built-in Spark expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.workspace import new_workspace

_BLANK = r"[\x20\x09-\x0D]+"

#: Lines with fewer words are removed only if they are equal to an earlier line.
LEAST_WORDS = 8

#: One word in so many may differ, but one in any case.
WORDS_PER_EDIT = 8

#: Words up to which a line is copied to each of its rare words; longer ones are compared as pairs.
LONG = 2048

#: Share of the documents that word frequencies are read from, and the counters they go to.
SAMPLE, COUNTERS = 1 / 16, 1 << 15


def _lines(docs: DataFrame, id: str, text: str) -> DataFrame:
    """``(id, line, words)`` for each line with a word; ``words`` is one string, joined by spaces."""
    lines = docs.where(F.col(id).isNotNull()).select(F.col(id).alias("id"), F.posexplode(F.split(text, "\n")).alias("line", "value"))
    value = F.col("value")
    odd = value.contains("  ")
    for blank in "\t\v\f\r":
        odd = odd | value.contains(blank)
    plain = F.trim(F.when(odd, F.regexp_replace(value, _BLANK, " ")).otherwise(value))
    return lines.select("id", "line", plain.alias("words")).where("words <> ''")


def _hashes(words: Column) -> Column:
    return F.transform(F.split(words, " "), lambda w: F.xxhash64(w))


def _frequencies(lines: DataFrame) -> bytes:
    """The binary logarithm of the number of words at each counter."""
    counted = lines.select(F.explode(_hashes(F.col("words"))).alias("h")).groupBy(F.pmod("h", F.lit(COUNTERS)).alias("at")).count()
    out = bytearray(COUNTERS)
    for at, count in counted.collect():
        out[at] = count.bit_length()
    return bytes(out)


def _rarest(hashes: Column, n: Column, frequencies: bytes) -> Column:
    """The rarest words of a line of ``n`` words, one more than may differ from a line it is near
    to. That line can be longer, so the bound is the one of the longest that comes into question."""
    def rank(h: Column) -> Column:
        often = F.ascii(F.substring(F.lit(frequencies), F.pmod(h, F.lit(COUNTERS)).cast("int") + 1, 1))
        return F.shiftleft(often.cast("long"), 56).bitwiseOR(F.shiftrightunsigned(h, 8))

    most = F.greatest(F.lit(1), F.floor(n / (WORDS_PER_EDIT - 1))).cast("int")
    return F.slice(F.array_sort(F.array_distinct(F.transform(hashes, rank))), F.lit(1), most + 1)


def _sketch(hashes: Column, shift: int) -> Column:
    """Whether the words that fall to each of 64 bits are odd in number."""
    bit = lambda h: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(h, shift).bitwiseAND(F.lit(63)).cast("int"))
    half = lambda h: F.shiftright(h, 40).bitwiseAND(F.lit(1)) == int(shift > 0)
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda bits, h: F.when(half(h), bits.bitwiseXOR(bit(h))).otherwise(bits))


def _as_characters(hashes: Column, shift: int) -> Column:
    """A string with one character for each word, out of the 2^20 beyond the basic plane."""
    code = lambda h: F.lpad(F.hex(F.shiftright(h, shift).bitwiseAND(F.lit(0xFFFFF)) + 0x10000), 8, "0")
    return F.decode(F.unhex(F.array_join(F.transform(hashes, code), "")), "UTF-32")


def _bound() -> Column:
    return F.greatest(F.lit(1), F.floor(F.greatest("a.n", "b.n") / WORDS_PER_EDIT)).cast("int")


def _by_word(lines: DataFrame, name: str) -> DataFrame:
    """A row for each rare word. That is many times the table, so it is never broadcast."""
    return lines.withColumn("rare", F.explode("rare")).hint("merge").alias(name)


def _fits() -> Column:
    return (F.col("a.rare") == F.col("b.rare")) & (F.abs(F.col("a.n") - F.col("b.n")) <= _bound())


def _able(lines: DataFrame) -> DataFrame:
    """``(id, line)`` of the lines whose sketch is near that of another."""
    other = (F.col("a.id") != F.col("b.id")) | (F.col("a.line") != F.col("b.line"))
    flipped = sum(F.bit_count(F.col(f"a.{x}").bitwiseXOR(F.col(f"b.{x}"))) for x in ("one", "two"))
    return _by_word(lines, "a").join(_by_word(lines, "b"), _fits() & other & (flipped <= 2 * _bound()), "left_semi").select("id", "line").distinct()


def _near(lines: DataFrame) -> DataFrame:
    """``(id, line)`` of the lines that are near an earlier one."""
    earlier = F.struct("b.id", "b.line") < F.struct("a.id", "a.line")
    one, two = (F.call_function("levenshtein", F.col(f"a.{x}"), F.col(f"b.{x}"), _bound()) >= 0 for x in ("one", "two"))
    short = lines.where(F.col("n") <= LONG)
    found = _by_word(short, "a").join(_by_word(short, "b"), _fits() & earlier & one & two, "left_semi").select("id", "line")

    long = lines.where(F.col("n") > LONG - LONG // WORDS_PER_EDIT - 1)
    places = long.select("id", "line", "n", "rare")
    at = [F.struct(f"{x}.id", f"{x}.line").alias(f"at_{x}") for x in "ab"]
    pairs = _by_word(places, "a").join(_by_word(places, "b"), _fits() & earlier).select(*at).distinct()
    for x in "ab":
        pairs = pairs.join(long.select(F.struct("id", "line").alias(f"at_{x}"), F.struct("n", "one", "two").alias(x)), f"at_{x}")
    return found.unionByName(pairs.where(one & two).select("at_a.id", "at_a.line")).distinct()


def repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """``(id, line)`` of each line that goes: all but the earliest of equal lines, and every line
    of ``least_words`` words or more that is near an earlier one of as many. Near means that at
    most one word in eight of the longer line differs, or one word if it has fewer than 16.

    Lines are compared by their words; lines without a word stay. Earlier means a smaller id, then
    a smaller line number (from 0). An earlier line counts even if it goes itself. Rows without an
    id, or with a null text, have no lines here. Rows that repeat an id share their places."""
    spark, root = docs.sparkSession, new_workspace(docs.sparkSession, "lines")
    n = F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) + 1
    lines = _lines(docs, id, text).withColumn("n", n)
    frequencies = _frequencies(_lines(docs.sample(SAMPLE, seed=1), id, text))

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    # The inner function names the hashes, so that they are made once and not for every use.
    def features(*more) -> Column:
        made = lambda h: F.struct(_rarest(h, F.col("n"), frequencies).alias("rare"), *(f(h, shift).alias(name) for name, f, shift in more))
        return F.when(F.col("n") >= least_words, F.transform(F.array(_hashes(F.col("words"))), made)[0])

    keyed = lines.select("id", "line", "n", F.unhex(F.md5("words")).alias("key"), features(("one", _sketch, 0), ("two", _sketch, 6)).alias("of"))
    keyed = written(keyed.select(F.struct("id", "line").alias("at"), "key", "n", "of"), "keys")
    firsts = written(keyed.groupBy("key").agg(F.min("at").alias("first"), F.count("*").alias("copies"), F.first("n").alias("n"), F.first("of").alias("of")), "firsts")

    # As tables, the few lines left have a known size when joins are planned: Spark then moves them and not the texts.
    able = written(_able(firsts.where("of IS NOT NULL").select("first.*", "n", "of.*")), "able")
    picked = lines.where(F.col("n") >= least_words).join(able, ["id", "line"], "left_semi")
    picked = written(picked.select("id", "line", "n", features(("one", _as_characters, 0), ("two", _as_characters, 20)).alias("of")).select("id", "line", "n", "of.*"), "picked")

    near = written(_near(picked), "near")
    marked = firsts.select("key", "first", "copies").join(near.select(F.struct("id", "line").alias("first"), F.lit(True).alias("near")), "first", "left")
    marked = marked.where("near OR copies > 1").select("key", "first", F.coalesce("near", F.lit(False)).alias("near"))
    gone = keyed.select("at", "key").join(marked, "key").where("near OR at > first")
    return gone.select("at.id", "at.line")


def remove_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents, all columns, without their repeated lines, and ``n_lines`` (lines of the
    given text) and ``n_removed``. A null text stays null; other lines stay in their order."""
    gone = repeated_lines(docs, id, text, least_words).groupBy("id").agg(F.collect_set("line").alias("__gone")).withColumnRenamed("id", "__id")
    out = docs.drop("n_lines", "n_removed").join(gone, docs[id] == gone["__id"], "left")
    # The inner function names the split text, so that it is split once and not for every line.
    stay = F.array_except(F.sequence(F.lit(0), F.size(F.split(text, "\n")) - 1), "__gone")
    cut = F.transform(F.array(F.split(text, "\n")), lambda lines: F.array_join(F.transform("__stay", lambda k: lines[k]), "\n"))[0]
    out = out.withColumn("__stay", F.when(F.col("__gone").isNotNull() & F.col(text).isNotNull(), stay))
    n_lines = F.when(F.col(text).isNull(), 0).otherwise(F.size(F.split(text, "\n"))).cast("long")
    removed = F.when(F.col("__stay").isNull(), 0).otherwise(n_lines - F.size("__stay")).cast("long")
    out = out.withColumns({"n_lines": n_lines, "n_removed": removed})
    return out.withColumn(text, F.when(F.col("__stay").isNull(), F.col(text)).otherwise(cut)).drop("__id", "__gone", "__stay")
