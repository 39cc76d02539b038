"""Corpus operators against plain versions, on small invented texts with odd rows."""

import os
import random

import numpy as np
import pytest
import tiktoken

from strata.llm import byte_bpe, exact_dedup, language_id, line_dedup, near_dedup, packing, quality_rules, substring_dedup, url_filter, warc
from strata.llm.components import connected_components
from tests.llm import brute

SCHEMA = "doc_id long, text string, kept string, component_id string"  # two names clash with results


def invented() -> list[tuple]:
    """Texts made up for the tests: random words, copies, near copies, shared passages, odd ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 90))) for _ in range(60)]
    passage = " ".join(word() for _ in range(30))
    texts += [texts[k] for k in range(0, 20, 3)] + [texts[3].replace(" ", "\t\n", 4)] * 3
    for k in range(12):
        copy = texts[k].split(" ")
        copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    texts += [f"{word()} {passage}\n{word()}" for _ in range(8)]
    texts += [None, "", "  \n\t", "!", "x" * 5000, "a b " * 300, "Der der\n" * 25, passage.upper()]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", None) for i, t in invented()], SCHEMA).repartition(3).cache()


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.select("doc_id", *columns).collect()}


def test_exact_duplicates(docs):
    assert by_id(exact_dedup.exact_duplicates(docs), "keep_id", "group_size", "kept", "text_sha256") == brute.exact(invented())
    assert exact_dedup.drop_duplicates(docs).columns == docs.columns


def test_fuse_filter_has_no_false_negative():
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    fuse = exact_dedup.BinaryFuse.load(exact_dedup.BinaryFuse.build(keys[:10_000]).dump())
    assert fuse.holds(keys[:10_000]).all() and fuse.holds(keys[10_000:]).mean() < 0.02
    assert len(exact_dedup.BinaryFuse.build(keys[:0]).dump()) > 0


def test_large_batch_on_a_small_snapshot_is_dealt_to_many_groups(spark, tmp_path, monkeypatch):
    screen = exact_dedup._screen_bucket

    def watched(rows, filters):
        assert len(rows) < 60
        return screen(rows, filters)

    monkeypatch.setattr(exact_dedup, "BUCKET_DIGESTS", 20)
    monkeypatch.setattr(exact_dedup, "_screen_bucket", watched)
    groups = spark.range(405).selectExpr("unhex(sha2(string(id), 256)) digest", "id keep_id", "1L copies")
    snapshot = exact_dedup.write_snapshot(groups.where("keep_id < 10"), str(tmp_path))
    got = exact_dedup.add_batch(snapshot, groups.where("keep_id >= 5")).collect()
    assert {r["keep_id"]: r["copies"] for r in got} == {k: 2 if 5 <= k < 10 else 1 for k in range(405)} and len(got) == 405


def test_repeated_passages(docs):
    from pyspark.sql import functions as F

    got = substring_dedup.remove_repeated_passages(docs)
    got = got.withColumn("left", F.sha2(F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")), 256))
    assert by_id(got, "n_words", "n_removed", "left") == brute.passages(invented())


def test_near_duplicates(docs):
    want = brute.near(invented(), 4)
    got = by_id(near_dedup.near_duplicates(docs, shingle=4), "n_shingles", "component_id", "kept")
    assert got == {i: (n, c, c == i) for i, (n, c) in want.items()}


def test_near_duplicates_at_a_low_threshold(spark):
    texts = []
    for k in range(60):  # made up: pairs that share exactly half of their words
        own = lambda part, n: " ".join("".join(chr(97 + int(c)) for c in f"{k:02}{part}{i:02}") for i in range(n))
        texts += [f"{own(0, 30)} {own(1, 15)}", f"{own(0, 30)} {own(2, 15)}"]
    pairs = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shingle=1, percent=50)
    assert by_id(pairs, "component_id") == {k: (k - k % 2,) for k in range(120)}
    assert near_dedup.banding(80) == (20, 4, 80)


def test_quality_features(docs):
    got = quality_rules.with_quality(docs.select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert by_id(got.select("doc_id", "quality.*"), *names) == {i: brute.quality(t) for i, t in invented()}
    assert quality_rules.keep_good(docs).count() == got.where("quality.kept").count()


def test_repeated_lines(docs):
    got = {tuple(r) for r in line_dedup.repeated_lines(docs).collect()}
    assert got == brute.lines(invented(), line_dedup.LEAST_WORDS)


def test_bound_of_repeated_lines_grows_with_their_length(spark):
    rng = random.Random(9)
    texts = []
    for n in (8, 15, 16, 23, 24, 40, 63, 64, 90):  # made up: lines with as many edits as may be, and with one more
        for more in (0, 1):
            line = [f"w{rng.randrange(500)}" for _ in range(n)]
            other = list(line)
            for k, at in enumerate(sorted(rng.sample(range(n), n // 8 + more), reverse=True)):
                other[at : at + 1] = [[f"new{k}"], [], [f"new{k}", other[at]]][k % 3 if n == 90 else 0]
            texts += [" ".join(line), " ".join(other)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {tuple(r) for r in line_dedup.repeated_lines(docs).collect()}
    assert got == brute.lines(list(enumerate(texts)), line_dedup.LEAST_WORDS) == {(k, 0) for k in range(1, len(texts), 4)}


def test_line_of_very_many_words(spark):
    words = [f"w{k % 977}" for k in range(30_000)]  # made up
    texts = [" ".join(words), "short line\n" + "\t ".join(words[:12_000] + words[12_001:]), " ".join(words[::-1])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [tuple(r) for r in line_dedup.repeated_lines(docs).collect()] == [(1, 1)]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_tree_encoding_equals_encoding_at_once(ranks):
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    tree = byte_bpe.TreeEncoder(ranks, leaf=16)
    for text in [t or "" for _, t in invented()] + ["it's  we'll\n\n  123 456,, ??" * 9, "日本語のテキスト" * 20, "ab" * 300 + " ", " " * 70]:
        ids = tree.encode(text)
        assert ids == whole.encode_ordinary(text)
        assert tree.decode(ids) == text.encode()


def test_packing_places_every_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, window=64, with_ids=True).collect()
    plain = packing.WordTokenizer(path).tokenizer
    for i, text in invented():
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        assert sum((r["ids"] for r in own), []) == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
    odd = "DİYARBAKIRİ, İ. क़, ড়. é, x."  # made up: some letters become a letter and an accent
    assert np.frombuffer(packing.WordTokenizer(path).encode(odd), "<u4").tolist() == plain.encode(odd, add_special_tokens=False).ids
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert all(n <= 64 and n & (n - 1) == 0 for n in filled.values())


def test_packing_remembers_few_words_between_tasks(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 60)
    monkeypatch.setattr(packing, "LASTING_WORDS", 20)
    tokenizer = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for k in range(50):
        text = f"the and of, word{k} other{k}. more{k}"
        assert np.frombuffer(tokenizer.encode(text), "<u4").tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(tokenizer.known) <= 60
    tokenizer.forget()
    assert len(tokenizer.known) == 20 and "the" in tokenizer.known


def test_languages(spark):
    rng = random.Random(3)
    words = {"en": "the of and that with house".split(), "de": "der die und nicht haus mit".split()}
    rows = [(k, " ".join(rng.choices(words[name], k=12)), name) for k, name in enumerate(["en", "de"] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !", None), (902, "", None)], "doc_id long, text string, lang string")
    got = by_id(language_id.predict_languages(docs, language_id.train_on_documents(docs)), "lang_pred", "score")
    assert all(got[k][0] == name for k, _, name in rows)
    assert [got[k] for k in (900, 901, 902)] == [("und", 0.0)] * 3
    empty = docs.limit(0)
    assert language_id.predict_languages(empty, language_id.train_on_documents(empty)).count() == 0


def test_archives_hold_each_payload_once(spark, tmp_path):
    html = ["<p>é\r\n\r\nWARC/1.1\r\n", None, "x", "<p>é\r\n\r\nWARC/1.1\r\n", "", "x"]
    pages = spark.createDataFrame([(k, None if k == 2 else f"http://a/{k}", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "warc"))
    rows = {r["page_id"]: r for r in warc.read_archives(spark, str(tmp_path / "warc")).collect()}
    assert {k: r["refers_to"] for k, r in rows.items()} == {0: None, 1: None, 2: None, 3: 0, 4: 1, 5: 2}
    assert {k: r["payload_bytes"] for k, r in rows.items()} == {k: len((h or "").encode()) for k, h in enumerate(html)}
    assert rows[1]["payload_digest"] == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_url_verdicts_follow_redirects(spark):
    rules = [url_filter.UrlRule("block", "bad.org", "/"), url_filter.UrlRule("allow", "bad.org", "/ok/"), url_filter.UrlRule("allow", "good.org", "/")]
    link = lambda to: f'<html><link href="{to}" rel="canonical"></html>'
    pages = [(1, "http://x.com/a", link("https://WWW.bad.org/b")), (2, "http://x.com/a#top", ""), (3, "http://y.bad.org/ok/1", link("http://bad.org/c")), (4, "nothing", None), (5, None, "x"), (6, "http://z.com/", link("http://good.org/b")), (7, "http://z.com?q=1", link("http://bad.org/c"))]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(table, url_filter.page_links(table), rules).collect()}
    assert got == {1: (None, "block"), 2: (None, "block"), 3: ("bad.org/ok/", "allow"), 4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow")}


def _verdicts(spark, pages, rules):
    table = spark.createDataFrame([(k, u, f'<link rel="canonical" href="{to}">' if to else "") for k, (u, to) in enumerate(pages)], "page_id long, url string, html string")
    return [r["verdict"] for r in url_filter.judge_urls(table, url_filter.page_links(table), rules).orderBy("page_id").collect()]


def test_relative_targets_and_closing_slashes(spark):
    rules = [url_filter.UrlRule("block", "x.com", "/de/")]
    pages = [("http://x.com/a/b", "../de/c"), ("http://x.com/a/d", "de/c"), ("http://x.com/e", "de/next.html"), ("http://y.com/f", "http://x.com/de/"), ("http://x.com/g/h", "./../../de/."), ("http://x.com/i", "mailto:de/")]
    assert _verdicts(spark, pages, rules) == ["block", "allow", "block", "block", "block", "allow"]


def test_pages_chosen_by_query_are_apart(spark):
    rules = [url_filter.UrlRule("block", "bad.org", "/")]
    pages = [("http://x.com/index.php?id=1", "http://bad.org/a"), ("http://x.com/index.php?id=2", ""), ("http://x.com/index.php?utm_source=z&id=1", "")]
    assert _verdicts(spark, pages, rules) == ["block", "allow", "block"]


def test_components_of_a_long_path(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 90), (90, 95), (7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(41), 0), 90: 90, 95: 90, 100: 90}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    for run in (exact_dedup.exact_duplicates, near_dedup.near_duplicates, substring_dedup.remove_repeated_passages, line_dedup.remove_repeated_lines, quality_rules.with_quality):
        assert run(none).count() == 0


def test_rows_without_or_with_the_same_id(spark):
    text = " ".join(f"w{k}" for k in range(30))
    odd = spark.createDataFrame([(None, text), (None, None), (2, text), (2, text), (5, text)], "doc_id long, text string")
    kept = lambda df: sorted(str(r["doc_id"]) for r in df.collect())
    assert kept(exact_dedup.drop_duplicates(odd)) == ["2", "None"]  # one of the equal rows, and the null text
    assert kept(near_dedup.drop_near_duplicates(odd)) == ["2", "None", "None"]  # rows without an id are left alone
    assert substring_dedup.remove_repeated_passages(odd).where("n_removed = 0").count() == 3
    assert line_dedup.remove_repeated_lines(odd).count() == 5


def test_a_repeated_id_loses_no_text_of_its_own(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a  b"), (2, "own text"), (3, "c"), (3, "c")], "doc_id long, text string")
    for drop in (exact_dedup.drop_duplicates, near_dedup.drop_near_duplicates):
        assert sorted(map(tuple, drop(docs).collect())) == [(1, "a b"), (2, "own text"), (3, "c")]


def test_prose_of_a_language_without_listed_words_is_kept(spark):
    # Made-up sentences in Polish and Russian.
    polish = "Wczoraj wieczorem poszliśmy razem nad rzekę, gdzie dzieci karmiły kaczki, a starsi rozmawiali spokojnie o pogodzie, ogrodach oraz planach następnego tygodnia, zanim zrobiło się ciemno."
    russian = "Вчера вечером мы пошли вместе к реке, где дети кормили уток, а взрослые спокойно говорили о погоде, садах и планах на следующую неделю, пока не стало совсем темно вокруг."
    docs = spark.createDataFrame([(1, polish, "pl"), (2, russian, "ru"), (3, russian, "en"), (4, "x", "pl")], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in quality_rules.keep_good(docs, lang="lang").collect()) == [1, 2]


def test_the_pipeline_keeps_clean_texts_and_packs_each_once(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(3)
    prose = lambda: " ".join(rng.choice(["the", "of", "and", "river", "stone", "walked", "quiet", "garden", "evening", "letter"]) + rng.choice("abcdefgh") * (rng.random() < 0.7) for _ in range(60))
    texts = [prose() for _ in range(6)]
    made = [(k, x, "en", "s", len(x or "")) for k, x in enumerate([*texts, texts[0], "### $$$ " * 30, None])]
    spark.createDataFrame(made, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in out} == set(range(6))
    for doc in range(6):
        pieces = sorted((r.start, r.length, r.doc_tokens) for r in out if r.doc_id == doc)
        assert sum(n for _, n, _ in pieces) == pieces[0][2] and [s for s, _, _ in pieces] == [sum(n for _, n, _ in pieces[:k]) for k in range(len(pieces))]
