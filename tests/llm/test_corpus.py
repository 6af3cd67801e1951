"""Corpus operators against brute force. All texts are made up for the tests,
among them null, empty and repeated ones, and columns with confusing names."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tidemark.llm import (decontamination, html_text, huffman, language_model, mixing, near_dedup, quality_classifier,
                          substring_dedup, token_files, url_filter)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, kept boolean, part int"


def made_up_documents():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgé", k=rng.randrange(2, 9))) for _ in range(300)]
    line = " ".join(rng.choices(vocabulary, k=20))
    texts = []
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.randrange(60, 200))
        if i % 5 == 1:  # a near copy
            words = texts[i - 1].split(" ")
            words[len(words) // 2] = "changed"
        texts.append(" ".join(words) if i % 7 else f"{line}\n{' '.join(words)}")
    texts += [None, "", " \n ", "two words", texts[0], texts[0].encode().upper().decode(), "same " * 90, vocabulary[0] * 3000]
    return [(i, text, "en" if i % 3 else None, f"s{i % 4}" if i % 9 else None, True, i) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def odd(spark):
    """Repeated rows and a row without any value."""
    return spark.createDataFrame([(1, "a b c d e f", "en", "x", None, None)] * 2 + [(None,) * 6], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_repeated_passages(documents, rows):
    found, first = by_id(substring_dedup.remove_repeats(documents)), {}
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        covered = set()
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i : i + 13]), doc_id) < doc_id:
                covered.update(range(i, i + 13))
        left = " ".join(word for i, word in enumerate(words) if i not in covered)
        assert tuple(found[doc_id]) == (doc_id, len(words), len(covered), left)


def test_near_copies(documents, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall((text or "").encode().lower().decode())
        sets[doc_id] = {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))}
    component = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {k: new if v == old else v for k, v in component.items()}
    found = by_id(near_dedup.near_duplicates(documents))
    assert {k: (v["n_shingles"], v["component_id"]) for k, v in found.items()} == {k: (len(s), component[k]) for k, s in sets.items()}
    assert len(set(component.values())) < len(rows)


def test_large_families_are_compared_in_parts(documents, monkeypatch):
    want = sorted(map(tuple, near_dedup.near_duplicates(documents).collect()))
    monkeypatch.setattr(near_dedup, "TASK_SHINGLES", 200)
    assert sorted(map(tuple, near_dedup.near_duplicates(documents).collect())) == want


def test_equal_sets_have_equal_checksums():
    sets = np.random.default_rng(0).integers(0, 1 << 63, (500, 40)).astype(np.uint64)
    sets[::2] = sets[0]
    sums = near_dedup.set_sums(sets.ravel(), np.arange(0, 20_001, 40), 1)
    assert len(set(sums[::2])) == 1 and len(set(sums)) == 251


def test_near_copies_with_unlike_signatures(spark):
    """Two sets of similarity 0.8 with only 28 of 48 signature values in common."""
    words = [f"w49x{i}" for i in range(100)]
    pages = spark.createDataFrame([(1, " ".join(words[:90])), (2, " ".join(words[10:]))], "doc_id long, text string")
    assert by_id(near_dedup.near_duplicates(pages, shingle=1))[2]["component_id"] == 1


@pytest.mark.parametrize("splits", [True, False])
def test_pairs_in_large_families_always_meet(spark, monkeypatch, splits):
    """Made-up pages of one template, each with one near copy and many pages
    that resemble it too little, in a family that can be split or cannot."""
    words = lambda name, n: [f"{name}{i}" for i in range(n)]
    texts = []
    for i in range(120):
        own = words("template", 60) + words(f"page{i}x", 30)
        texts += [own, [*own[:-1], "changed"]]
    order = random.Random(3).sample(range(240), 240)
    pages = spark.createDataFrame([(order[i], " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    monkeypatch.setattr(near_dedup, "TASK_SHINGLES", 1000)
    monkeypatch.setattr(near_dedup, "LIKELY", 15)
    if not splits:
        monkeypatch.setattr(near_dedup, "split_families", lambda members, *_: members.select("doc", "family"))
    found = {row["doc_id"]: row["component_id"] for row in near_dedup.near_duplicates(pages).collect()}
    assert found == {order[i]: min(order[i], order[i ^ 1]) for i in range(240)}


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_benchmark_passages(spark, documents, rows, block_bytes):
    passage = rows[3][1].split()
    items = [("long", " ".join(passage[5:25]).encode().upper().decode()), ("short", "two, words"), ("none", "..."), ("null", None)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = by_id(decontamination.find_benchmark(documents, benchmark, block_bytes=block_bytes))
    assert found[3]["items"] == ["long"] and found[3]["hit_words"] == list(range(5, 25))
    assert found[63]["items"] == ["short"] and found[60]["n_words"] == 0 and found[2]["items"] == []
    assert {3, 63}.isdisjoint(by_id(decontamination.remove_benchmark(documents, benchmark)))
    cut = by_id(decontamination.remove_benchmark(documents, benchmark, whole=False))
    assert cut[3]["text"].split() == passage[:5] + passage[25:] and cut[63]["text"] == "" and cut[2]["text"] == rows[2][1]


def test_mixing(documents, rows):
    found = by_id(mixing.mix_sources(mixing.document_sizes(documents), group_rows=4))
    taken, size, target = Counter(), Counter(), {}
    for row in found.values():
        assert row["size"] == len(WORD.findall(rows[row["doc_id"]][1] or "")) and 0 <= row["copies"] <= 3
        taken[row["source"]] += row["size"] * row["copies"]
        size[row["source"]] += row["size"]
        target[row["source"]] = row["target"]
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 200 for s in target)
    again = by_id(mixing.mix_sources(mixing.document_sizes(documents.repartition(2)), group_rows=4))
    assert again == found


def test_token_files_round_trip(spark, documents, rows, tmp_path, monkeypatch):
    path = token_files.default_tokenizer()
    token_files.write_tokens(documents, str(tmp_path / "tokens"), path)
    tokenizer, start = token_files.piece_tokenizer(path).tokenizer, 0
    found = by_id(token_files.read_tokens(spark, str(tmp_path / "tokens")))
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert found[doc_id]["start"] == start and np.frombuffer(found[doc_id]["ids"], "<u4").tolist() == ids
        start += len(ids)


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 4000])
def test_huffman_round_trip(count):
    symbols = np.random.default_rng(count).zipf(1.3, count) % 5000
    lengths = huffman.code_lengths(np.bincount(symbols, minlength=5000), limit=14)
    assert lengths.max(initial=0) <= 14 and (0.5 ** lengths[lengths > 0].astype(float)).sum() <= 1
    data, checkpoints = huffman.encode(symbols, huffman.canonical_codes(lengths), lengths)
    assert (huffman.decode(data, checkpoints, count, huffman.decoding_table(lengths)) == symbols).all()


def test_language_model_learns_from_both_sides():
    texts = [bytes([(i * 7 + j) % 50 for j in range(200)]) for i in range(40)]
    network = language_model.new_network()
    seen = {name: np.zeros_like(values) for name, values in network.items()}
    words, around, _ = language_model.contexts(texts[:30])
    for _ in range(60):
        language_model.train(network, words, around, seen)
    held_out = language_model.score_texts(texts[30:], network) / 200
    assert (held_out > np.log(1 / 50) / 2).all()


def test_language_model_trains_on_every_place(spark):
    texts = spark.createDataFrame([(bytearray(range(12)),)], "classes binary")
    network = language_model.new_network()
    for number in range(language_model.ROUNDS):
        network = language_model.train_round(texts, network, number)
    assert network["output_bias"][:12].min() > network["output_bias"][12:].max()


@pytest.mark.parametrize("looked_up", [191, 65_536])
def test_every_word_has_its_own_probability(spark, monkeypatch, looked_up):
    """Made-up texts: two that differ in one word of the same class, which is
    common in one and occurs once in the other."""
    monkeypatch.setattr(language_model, "LOOKED_UP", looked_up, raising=False)
    filler = " ".join(f"f{i}" for i in range(191))
    hashes = lambda text: language_model.find_words(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]), language_model.SPACED_LOWER).hashes
    common, *others = [f"r{i}" for i in range(1000)]
    once = next(word for word in others if (hashes(word)[0] - hashes(common)[0]) % np.uint64(64) == 0)
    texts = [f"f1 f2 {common} f3 f4", f"f1 f2 {once} f3 f4", *[filler] * 20, *[common] * 8]
    found = by_id(language_model.score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert found[0]["log_likelihood"] - found[1]["log_likelihood"] == pytest.approx(np.log(9))


def test_near_copies_of_texts_that_share_an_id(spark):
    """Made-up texts: two families of near copies, whose members share ids."""
    family = lambda name, i: " ".join(f"{name}{j}" for j in range(80 + i))
    rows = [(1, family("a", 0)), (2, family("a", 1)), (2, family("b", 0)), (3, family("b", 1)), (3, family("a", 2)), (4, "alone")]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(row["doc_id"] for row in found) == [doc_id for doc_id, _ in rows]
    assert {row["doc_id"] for row in found if row["kept"]} == {1, 4}


def test_labellers_are_weighed_by_agreement():
    clean, noisy = "A plain sentence with some words in it. " * 3, "### $$$ %%% WORD!! |"
    sound = " ".join(f"word{i} and then it goes on{'.' if i % 3 == 0 else ''}" for i in range(60))
    counts = np.zeros(3 ** len(quality_classifier.LABELLERS), np.int64)
    data = [text.encode() for text in (sound, noisy * 60, clean)]
    offsets = np.cumsum([0, *map(len, data)])
    patterns = quality_classifier.pattern_codes(quality_classifier.votes(np.frombuffer(b"".join(data), np.uint8), offsets))
    np.add.at(counts, patterns, [80, 20, 5])
    labels = quality_classifier.label_model(counts)
    assert labels[patterns[0]] > 0.9 and labels[patterns[1]] < 0.1


def test_url_verdicts(spark):
    urls = {"http://WWW.a.com/x?y": ("www.a.com", "/x", "com/", "allow"), "http://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
            "https://m.example.com/en/1#t": ("m.example.com", "/en/1", "example.com/en/", "block"), "http://a.net/es/": ("a.net", "/es/", "net/es/", "block"),
            "http://casino-a.org": ("casino-a.org", "", None, "block"), "http://essex.org/free": ("essex.org", "/free", None, "allow"),
            "http://free-bets.org/": ("free-bets.org", "/", None, "block"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    assert [tuple(row)[1:5] for row in url_filter.judge_urls(pages).orderBy("page_id").collect()] == list(urls.values())


@pytest.mark.parametrize("html, text", [
    ("<body><nav><a>Home</a></nav><header>Site</header><article><h1>T &amp; U</h1><p><b>One.<br><p>Two\n  three.</article><footer>f</footer>", "T & U\nOne.\nTwo three."),
    ("<div class='menu'>a b</div><div id=main><p>Some text, long enough.</p><p>More.</p><div class='user-comments'><p>Nice!</p></div></div><script>var a='</p>'</script>", "Some text, long enough.\nMore."),
    ("<div class='content-sidebar-wrap'><p>Some text, long enough.</p><p>More.</p><div class='sidebar'><p>Links.</p></div></div>", "Some text, long enough.\nMore."),
    ("<form><div class='post comments-open'><p>Some text, long enough.</p><p>More.</p></div></form>", "Some text, long enough.\nMore."),
    ("<div class='has-sidebar'><article><p>Short.</p></article></div><div class='cookie'><p>A notice, longer than the text.</p></div>", "Short."),
    ("<h1>Title</h1><div>By A. Writer</div><div><p>Let <math><mi>E</mi><mo>=</mo><mi>m</mi></math>, as always.</p><p>More</p></div>", "Title\nBy A. Writer\nLet E=m, as always.\nMore"),
    ("<table><tr><td><a>Home</a><br><a>News</a></td><td><p>Some text, long enough.</p><p>More.</p></td></tr></table>", "Some text, long enough.\nMore."),
    ("<nav>only</nav>", ""), ("<h1>Only</h1>", "Only"), ("no tags", "no tags"), ("", ""), (None, "")])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


def test_articles_of_generated_pages():
    """Pages made up from parts, so that their articles are known."""
    rng = random.Random(3)
    around = ["<div><ul><li><a href=a>Home</a></li><li><a href=b>News</a></li></ul></div>", "<div><ul><li>Home</li><li>About us</li></ul></div>",
              "<div class='ad'><p>Buy this, it is good!</p></div>", "<script>if (a < b) { c(); }</script>"]
    after = ["<div><p>Copyright 2020 Some Company. All rights reserved.</p></div>", "<ol class='commentlist'><li><p>Nice, really!</p></li></ol>",
             "<div><a href=a>Terms</a> <a href=b>Contact</a></div>", "<form><p>Subscribe here.</p><input></form>"]
    for _ in range(300):
        lines = [" ".join(rng.choices(["word", "más", "a", "longer,", "end.", "1 &lt; 2"], k=rng.randrange(12, 80))) + "." for _ in range(rng.randrange(2, 9))]
        lines.insert(rng.randrange(1, len(lines) + 1), "Short line")
        article = "<div>" + "".join(f"<p>{line}</p>\n" for line in lines) + "</div>"
        page = "".join(rng.sample(around, rng.randrange(4))) + article + "".join(rng.sample(after, rng.randrange(4)))
        for _ in range(rng.randrange(3)):
            page = f"<div>{page}</div>"
        assert html_text.main_text(f"<html><body>{page}</body></html>") == "\n".join(lines).replace("&lt;", "<"), page


def test_deeply_nested_page():
    assert html_text.main_text("<div>x" * 50_000) == "\n".join("x" * 50_000)


def test_odd_pages(spark):
    schema = "page_id long, url string, html string, text string"
    rows = [(1, "u", "<p>One.</p>", "other")] * 2 + [(None,) * 4]
    found = html_text.extract_text(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found), key=str) == [(1, "u", "One.", 4)] * 2 + [(None, None, "", 0)]
    assert html_text.extract_text(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("operator", [
    near_dedup.near_duplicates, substring_dedup.remove_repeats, quality_classifier.classify_quality,
    language_model.score_documents, lambda docs: mixing.mix_sources(mixing.document_sizes(docs)),
    lambda docs: token_files.token_report(docs, token_files.default_tokenizer())])
def test_odd_and_empty_tables(operator, odd, empty):
    assert sorted((row["doc_id"] for row in operator(odd).collect()), key=str) == [1, 1, None]
    assert operator(empty).count() == 0


def test_pipeline_keeps_columns(spark, documents, tmp_path):
    spark.createDataFrame([("a", "no such words anywhere")], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents.columns
    assert 40 <= docs.count() <= 70
