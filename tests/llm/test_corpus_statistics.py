"""Language model, token alignment and source audit against plain versions, on small invented texts."""

import itertools
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import source_audit, subword_lm, token_alignment
from strata.llm.byte_bpe import read_ranks
from tests.llm.brute import sha, words
from tests.llm.test_corpus_operators import invented

LOWER = {c: c + 32 for c in range(65, 91)}
#: Texts made up for the test: blanks, marks and characters that tokenizers treat in their own way.
ODD = ["\n x", "a\n\n b  c ", "▁x ▁", "\n", "a\r\nb\t c  d", "<s> <|endoftext|> hi", "é  x\x1c y", "日本語 中\n\n\n文", "a \n b", "\t\t a", "a　 b", "� z", "  two  spaces\n  and\n\n  lines  \n"]
SCHEMA = "doc_id long, text string, lang string, source string, key string, block string"  # two names clash with the operators' own


@pytest.fixture(scope="module")
def rows():
    texts = [t for _, t in invented()] + ODD
    made = [(i, t, ("en", "de", None)[i % 3], f"s{i % 5}" if i % 7 else None, "x", None) for i, t in enumerate(texts)]
    return [*made, *made[:4], (None, "no id here", "en", "s1", None, None), (500, None, "xx", "lonely", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_documents_are_scored(docs, rows):
    out = subword_lm.score_documents(docs, F.crc32(F.col("doc_id").cast("string")) % 7 != 2, vocabulary("piece_bpe_32k.model"))
    counts, ends, texts = Counter(), 0, []
    for i, text, *_ in rows:
        own = words((text or "").translate(LOWER))
        train = i is not None and zlib.crc32(str(i).encode()) % 7 != 2
        texts.append((i, own, train))
        if train:
            counts.update(own)
            ends += 1
    total, distinct = sum(counts.values()) + ends, len(counts) + 1
    want = []
    for i, own, train in texts:
        base = sum(math.log10((n + 1) / (total + distinct + 1)) for n in [*map(counts.__getitem__, own), ends])
        want.append((str(i), train, len(own) + 1, sum(w in counts for w in own) + 1, total, round(base, 6)))
    got = out.collect()
    assert sorted((str(r.doc_id), r.train, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == sorted(want)
    assert all(r.score < 0 and math.isfinite(r.score) for r in got)
    own = {r.doc_id: r.score / r.n_tokens for r in got}
    assert own[0] > own[max(i for i, t, *_ in rows if t == "日本語 中\n\n\n文")]


def test_words_are_summed_over_all_spellings():
    pieces = subword_lm.Pieces.read(vocabulary("piece_bpe_32k.model"))
    lattice = subword_lm.Lattice(pieces, *pieces.weights(np.zeros(len(pieces.prior)), 0))

    def weight(part: str, first: bool):
        codes = subword_lm._characters([part])[0, 0 if first else 1 :]
        h = np.zeros(1, np.uint64)
        for c in codes:
            h = h * subword_lm._BASE + c
        at = np.searchsorted(pieces.hashes, h)[0]
        return lattice.weights[at] if at < len(pieces.hashes) and pieces.hashes[at] == h[0] else None

    def plain(word: str) -> float:
        ways = 0.0
        for cuts in itertools.product((0, 1), repeat=len(word)):  # a cut after the mark and between characters
            edges = [0, *(k + 1 for k in range(1, len(word)) if cuts[k]), len(word) + 1]
            edges = [0, 1, *edges[1:]] if cuts[0] else edges
            total = 0.0
            for a, b in itertools.pairwise(edges):
                part = word[max(a - 1, 0) : b - 1]
                found = weight(part, a == 0)
                if found is None and a and b == a + 1:
                    found = sum(lattice.weights[pieces.bytes[x]] for x in part.encode())
                total = -math.inf if found is None else total + found
            ways += math.exp(total)
        return math.log(ways) + lattice.end

    made = ["the", "a", "naïve", "x世界", "▁q", "𐍈b", "there"]
    assert np.allclose(lattice.score(made), [plain(w) for w in made])
    times = np.arange(1.0, 8)
    used = lattice.expected(made, times)
    assert math.isclose(used[pieces.begins].sum(), times.sum())  # each word begins once


def test_tokens_are_aligned(docs, rows):
    import sentencepiece
    from tokenizers import Tokenizer

    paths = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    a, b = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    one = {i: token for token, i in read_ranks(vocabulary("byte_bpe_50k.tiktoken")).items()}
    two = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in range(b.get_piece_size()) for p in [b.id_to_piece(i)]]
    texts, count = [], Counter()
    for i, text, *_ in rows:
        x, y = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text or "")
        if not text or {b"".join(map(one.get, x)), b"".join(two[k] for k in y)} != {f" {text}".encode()}:
            texts.append((i, [], [], [], None))
            continue
        ends = [{e: k + 1 for k, e in enumerate(itertools.accumulate(len(of[t]) for t in ids))} for ids, of in ((x, one), (y, two))]
        both = [(0, 0), *((ends[0][e], ends[1][e]) for e in sorted(set(ends[0]) & set(ends[1])))]
        links = [(x[p - 1], y[q - 1]) for p, q in both[1:]]
        groups = ";".join(",".join(map(str, x[p:r])) + "|" + ",".join(map(str, y[q:s])) for (p, q), (r, s) in itertools.pairwise(both))
        count.update(links)
        texts.append((i, x, y, links, groups))
    best = defaultdict(int)
    for (_, y), n in count.items():
        best[y] = max(best[y], n)
    want = [(str(i), len(x), len(y), len(ls), len(ls), sum(count[k] == best[k[1]] for k in ls), sum(count[k] for k in ls), "" if g is None else sha(g)) for i, x, y, ls, g in texts]
    got = token_alignment.align_documents(docs, vocabulary("byte_bpe_50k.tiktoken"), paths[1]).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == sorted(want)


def test_looking_counts_up_frees_the_tokenizers(monkeypatch):
    monkeypatch.setattr(token_alignment, "TokenPair", lambda *_: object())
    monkeypatch.setattr(token_alignment.SparkFiles, "get", lambda name: name)
    token_alignment._tokenizers("ranks", "pieces")
    same, best = np.array([[3, 5, 2]]), np.array([[5, 4]])
    assert list(token_alignment._look_up(same, best)(iter([]))) == []
    assert token_alignment._tokenizers.cache_info().currsize == 0


def test_sources_are_told_apart(docs, rows):
    found, holders, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        groups.add((lang, source))
        found[lang, source].update(terms)
        holders[lang].update(set(terms))
    want = set()
    for lang, source in groups:
        kept = [t for t, n in holders[lang].items() if n >= 10]
        others = [s for own, s in groups if own == lang and s != source]

        def share(count):
            total = sum(map(count, kept)) + 2 * len(kept)
            return {t: 1 + 10**9 * (count(t) + 2) // total for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        shares = {s: share(lambda t, s=s: found[lang, s][t]) for s in [source, *others]}
        whole = share(lambda t: sum(found[lang, s][t] for s in shares))
        own = shares[source]
        pairs = [(-sum(apart(own[t], shares[s][t]) for t in kept), s.encode()) for s in others]
        terms = [(-apart(own[t], whole[t]), t.encode()) for t in kept if found[lang, source][t] and own[t] > whole[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
            want |= {(lang, source, part, item.decode(), -value, k) for k, (value, item) in enumerate(items, 1)}
    got = [tuple(r) for r in source_audit.audit_sources(docs).collect()]
    assert len(got) == len(want) and set(got) == want and {r[2] for r in got} == {"pair", "term"}


def test_totals_of_sources_are_not_worked_out_again_for_each_distance(docs):
    plan = source_audit.audit_sources(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") <= 4 and "count(distinct" not in plan


def test_full_memory_only_makes_more_runs():
    texts = pa.array(["a b a", "b c", "a", "d " * 3])
    batch = pa.RecordBatch.from_arrays([pa.array(["x"] * 4), pa.array(["s", "s", "t", "s"]), texts], names=["lang", "source", "text"])
    counts = []
    for room in (1, 1000):
        total, runs = Counter(), list(source_audit.index_blocks(iter([batch]), room))
        for run in runs:
            for r in run.to_pylist():
                total[r["source"], r["term"]] += r["n"]
        counts.append((total, len(runs)))
    assert counts[0][0] == counts[1][0] and counts[0][1] > counts[1][1]


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    pieces = vocabulary("piece_bpe_32k.model")
    assert source_audit.audit_sources(none).count() == 0
    assert token_alignment.align_documents(none, vocabulary("byte_bpe_50k.tiktoken"), pieces).count() == 0
    assert subword_lm.score_documents(none, F.lit(True), pieces).count() == 0
