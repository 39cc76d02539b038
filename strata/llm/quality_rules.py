"""Quality rules: a table of thresholds compiled into one Spark projection.

Every feature and every rule is a built-in Spark expression over one document's text, so the
whole filter is a scan with a projection: no shuffle, no user function, memory bounded by one text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLANK = r"[\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 8

#: Languages whose frequent function words are listed: English, German, French, Spanish.
LISTED = ("en", "de", "fr", "es")
STOP_WORDS = (
    "the of and to in a is that for it with as was on by be are "
    "der die und das ist nicht mit ein eine zu den von auf im dem sich als "
    "le la les de et des est une un que dans pour pas du en sur "
    "el los las y que del por con para se una es no"
).split()


@dataclass(frozen=True)
class Rule:
    """Rejects a document whose ``feature`` per ``per`` leaves the range. Bounds belong to it."""

    feature: str
    per: str
    least: float | None = None
    most: float | None = None

    def broken(self, features: str) -> Column:
        """True where the rule rejects; a document without any ``per`` breaks no rule."""
        ratio = F.col(f"{features}.{self.feature}") / F.when(F.col(f"{features}.{self.per}") > 0, F.col(f"{features}.{self.per}"))
        out = F.lit(False)
        if self.least is not None:
            out = out | (ratio < self.least)
        if self.most is not None:
            out = out | (ratio > self.most)
        return F.coalesce(out, F.lit(False))


#: Bounds are wide: they catch text that is not prose in any of the corpus languages, such as
#: tables, shouting, symbol noise and repeated lines, and leave prose alone.
RULES = (
    Rule("word_chars", "n_words", least=2.0, most=14.0),
    Rule("n_symbols", "n_words", most=0.1),
    Rule("n_exclaims", "n_words", most=0.5),
    Rule("n_stop_words", "n_words", least=0.02),
    Rule("n_dup_lines", "n_lines", most=0.4),
)


def _repeat_words(hashes: str) -> str:
    """SQL for the number of words lying in a window that occurs twice or more.

    Texts without a repeated window, nearly all, end after a linear distinct count. For the
    others the windows are sorted by fingerprint, so equal ones become neighbours; the places of
    those are sorted again, and each adds the words up to the next place, at most a window."""
    w = _REPEAT_WINDOW
    ordered = f"array_sort(transform({hashes}, (h, i) -> struct(h, i)))"
    places = (
        f"transform(array({ordered}), s -> array_sort(transform(filter("
        "transform(s, (x, i) -> struct(x.i AS at, (i > 0 AND x.h = s[greatest(i - 1, 0)].h) OR "
        "(i < size(s) - 1 AND x.h = s[least(i + 1, size(s) - 1)].h) AS again)), x -> x.again), x -> x.at)))[0]"
    )
    covered = (
        f"transform(array({places}), p -> aggregate(transform(p, (x, i) -> "
        f"if(i = size(p) - 1, {w}, least({w}, p[least(i + 1, size(p) - 1)] - x))), 0, (s, x) -> s + x))[0]"
    )
    return f"if(size(array_distinct({hashes})) = size({hashes}), 0, {covered})"


def with_quality(docs: DataFrame, text: str = "text", column: str = "quality", rules: tuple[Rule, ...] = RULES, min_words: int = 20, max_repeat_percent: int = 30, lang: str | None = None) -> DataFrame:
    """Adds one struct column with the features of each text and the verdict on it.

    Features (long): ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters
    of ``#*$%&|<>``), ``n_exclaims``, ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal
    to an earlier line), ``n_stop_words`` and ``n_repeat_words`` (words in 8-word windows found
    twice or more in the text). ``base_failed``: fewer than ``min_words`` words, or over
    ``max_repeat_percent`` percent of them in repeated windows. ``kept``: neither that nor any
    broken rule.

    ``lang`` names a column with each text's language, if known: prose of a language whose function
    words are not listed breaks no rule about them.

    A null text counts as empty; it has no words and is not kept. Other columns, rows that repeat
    and an existing column of another name pass through unchanged."""
    body = F.coalesce(F.col(text), F.lit(""))
    blank, w = "\x20\x09\x0a\x0b\x0c\x0d", _REPEAT_WINDOW
    window = ", ".join(f"__hashes[i + {k}]" for k in range(w))
    counts = {
        "n_words": F.size("__words"),
        "word_chars": F.length(F.translate(body, blank, "")),
        "n_symbols": F.length(body) - F.length(F.translate(body, _SYMBOLS, "")),
        "n_exclaims": F.length(body) - F.length(F.translate(body, "!", "")),
        "n_lines": F.size("__lines"),
        "n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
        "n_stop_words": F.size(F.filter("__words", lambda x: F.lower(x).isin(*dict.fromkeys(STOP_WORDS)))),
        "n_repeat_words": F.expr(_repeat_words("__windows")),
    }
    q = "__counts"
    base_failed = (F.col(f"{q}.n_words") < min_words) | (100 * F.col(f"{q}.n_repeat_words") > max_repeat_percent * F.col(f"{q}.n_words"))
    listed = F.lit(True) if lang is None else F.coalesce(F.lower(lang).isin(*LISTED), F.lit(True))
    broken = reduce(or_, (r.broken(q) & listed if r.feature == "n_stop_words" else r.broken(q) for r in rules), F.lit(False))
    return (
        docs.withColumns(
            {
                "__words": F.array_remove(F.split(body, _BLANK), ""),
                "__lines": F.filter(F.split(body, "\n"), lambda x: F.length(F.translate(x, blank, "")) > 0),
            }
        )
        .withColumn("__hashes", F.transform("__words", lambda x: F.xxhash64(x)))
        .withColumn("__windows", F.expr(f"if(size(__hashes) < {w}, array(), transform(sequence(0, size(__hashes) - {w}), i -> xxhash64({window})))"))
        # Spark copies the definition of a filtered column into the filter, nested ones many times over,
        # unless it is not deterministic. The always true condition keeps each count evaluated once.
        .withColumn(q, F.when(F.monotonically_increasing_id() >= 0, F.struct(*(x.cast("long").alias(name) for name, x in counts.items()))))
        .withColumn(column, F.struct(f"{q}.*", base_failed.alias("base_failed"), (~base_failed & ~broken).alias("kept")))
        .drop("__words", "__lines", "__hashes", "__windows", q)
    )


def keep_good(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that the rules keep, with their own columns only."""
    return with_quality(docs, text, "__quality", **options).where("__quality.kept").drop("__quality")
