"""Text operators against plain Python on small rows. All texts and pages are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vaglio.llm import (
    byte_bpe, html_content, language_id, near_copies, quality_model, quality_rules, scaled_sketches, source_mix, token_shards, warc_bundles, word_hashes
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _key string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Plain texts, near and exact copies, and odd ones: null, empty, blank, one word, other scripts, one long text."""
    pick = random.Random(7)
    known = ["".join(pick.choice("abcdefgé") for _ in range(pick.randint(1, 8))) for _ in range(400)]
    out = [" ".join(pick.choice(known) for _ in range(pick.randint(12, 90))) for _ in range(60)]
    for k in range(20):
        copy = out[k].split(" ")
        copy[pick.randrange(len(copy))] = "changed"
        out += [" ".join(copy), out[k].upper()]
    return [*out, None, "", " \n\t", "word", "two words", "naïve 漢字 😀 don't  stop here\n\n<|endoftext|> 12345", "long text " * 30_000]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(k, t, "en" if k % 9 else None, [None, "a", "b", "c"][k % 4], None, "extra") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_word_hashes_tell_words_apart(texts):
    for text, found in zip(texts, word_hashes.words_of_texts(pa.array(texts))):
        lower = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)]
        assert len(found) == len(lower) and len(set(found.tolist())) == len(set(lower))


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_copies_equal_all_pairs(documents, texts, size, percent):
    sets = []
    for text in texts:
        own = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)]
        sets.append({tuple(own[k : k + size]) for k in range(max(1, len(own) - size + 1))} if own else set())
    component = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    found = by_id(near_copies.near_copies(documents, size, percent))
    assert [(found[k]["n_shingles"], found[k]["component_id"], found[k]["kept"]) for k in range(len(texts))] == [
        (len(s), c, c == k) for k, (s, c) in enumerate(zip(sets, component))
    ]


def test_long_lists_link_a_large_group_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "SHORT_LIST", 5)
    base = [f"w{k}" for k in range(80)]
    rows = [(k, " ".join(base if not k else base[: k + 5] + [f"own{k}"] + base[k + 6 :])) for k in range(60)]
    rows += [(k, " ".join(base[:30] + [f"x{k}y{j}" for j in range(60)])) for k in range(60, 90)]
    found = by_id(near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85))
    assert {k: r["component_id"] for k, r in found.items()} == {k: 0 if k < 60 else k for k in range(90)}


def test_long_lists_are_split_by_enough_hashes(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "SHORT_LIST", 5)
    # all share hash 500 in their fourth place, the first two also 900 in their tenth
    low = lambda k: [*range(10 * k, 10 * k + 3), 500, *range(600 + 5 * k, 605 + 5 * k), 900 if k < 3 else 900 + k, *range(1000 * k, 1000 * k + 54)]
    heads = spark.createDataFrame([(k, 100, low(k)[: near_copies.LISTED + near_copies.NEXT]) for k in range(1, 12)], "id long, n long, low array<long>")
    keys = [{r.key for r in near_copies._listed(heads).collect() if r.id == k} for k in (1, 2)]
    assert keys[0] & keys[1]


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    text = lambda name: " ".join(f"{name}{k}" for k in range(40))
    rows = [(1, text("a")), (1, text("a")), (None, text("b")), (None, text("b")), (2, text("c")), (3, text("c")), (3, text("d")), (None, text("a")), (4, None), (4, None)]
    kept = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "").collect()
    expected = [(1, text("a")), (None, text("b")), (2, text("c")), (3, text("d")), (4, None), (4, None)]
    assert sorted(map(tuple, kept), key=str) == sorted(expected, key=str)


def test_short_texts_are_found_in_long_ones(spark):
    long = [f"w{k}" for k in range(4000)]
    frame = spark.createDataFrame([(" ".join(long[k : k + 14]), " ".join(long)) for k in range(0, 3900, 20)], "short string, long string")
    shares = [r[0] for r in frame.select(scaled_sketches.containment(scaled_sketches.sketch(F.col("short")), scaled_sketches.sketch(F.col("long")))).collect()]
    assert set(shares) <= {1.0, None} and shares.count(None) < len(shares) / 50


def test_fingerprints_follow_the_edited_text(documents, texts):
    found = by_id(scaled_sketches.fingerprints(documents))
    order = sorted(range(len(texts)), reverse=True)
    for k, after in zip(order, order[1:] + order[:1]):
        text, other = texts[k] or "", texts[after] or ""
        edited = text[: len(text) - len(text) // 2] + other[: len(text) // 2]
        assert found[k]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and found[k]["n_chars"] == len(text)
        assert 0 <= found[k]["near_edited"] <= 1 and (bool(found[k]["fingerprint"]) == bool(words(text)))


def test_bpe_equals_the_tokenizer_library_and_decodes_exactly(documents, texts):
    import tiktoken

    ranks = byte_bpe.read_ranks()
    plain = tiktoken.Encoding("plain", pat_str=token_shards.SPLIT, mergeable_ranks=byte_bpe.ranks_of(ranks), special_tokens={})
    found = by_id(byte_bpe.decode(byte_bpe.encode(documents, ranks), ranks))
    for k, text in enumerate(texts):
        assert np.frombuffer(found[k]["ids"], "<u4").tolist() == plain.encode_ordinary(text or "")
        assert found[k]["decoded"].decode() == (text or "")


def test_token_shards_hold_every_document_once(documents, texts, tmp_path):
    ranks = byte_bpe.read_ranks()
    index = token_shards.write_shards(documents, str(tmp_path / "shards"), ranks)
    found = by_id(token_shards.read_shards(index))
    known = {rank: token for token, rank in byte_bpe.ranks_of(ranks).items()}
    assert sorted(r["slot"] for r in found.values()) == list(range(len(texts)))
    for k, text in enumerate(texts):
        assert b"".join(known[i] for i in np.frombuffer(found[k]["ids"], "<u2").tolist()).decode() == (text or "")
    assert all(p.stat().st_size % (2 * token_shards.ROW_TOKENS) == 0 for p in (tmp_path / "shards").glob("shard-*"))


@pytest.mark.parametrize("size", [1, 2, 3, 97, 1000])
def test_permutation_reaches_every_slot(size):
    assert sorted(token_shards.permuted(np.arange(size), size, 5).tolist()) == list(range(size))


def test_mix_meets_its_targets(documents):
    rows = [r.asDict() for r in source_mix.mix(source_mix.with_sizes(documents)).collect()]
    assert sum(r["size"] for r in rows) == pytest.approx(sum({r["source"]: r["target"] for r in rows}.values()))
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
        assert all(0 <= r["taken"] <= 3 * r["size"] for r in own)


def test_rule_counts_equal_plain_python(documents, texts):
    found = by_id(quality_rules.judge(documents, []))
    for k, text in enumerate(texts):
        own = words(text)
        runs = [tuple(own[i : i + 5]) for i in range(len(own) - 4)]
        often = {r for r in runs if runs.count(r) > 1} if len(runs) < 2_000 else set(runs)
        covered = {i + j for i, r in enumerate(runs) if r in often for j in range(5)}
        failed = len(own) < 10 or 100 * len(covered) > 20 * len(own)
        got = found[k]
        assert (got["n_words"], got["n_repeat_words"], got["word_chars"], got["kept"]) == (len(own), len(covered), sum(map(len, own)), not failed)


def test_models_learn_a_planted_difference(spark):
    pick = random.Random(3)
    make = lambda k: " ".join(pick.choice(["the", "and", "house", "which"] if k % 2 else ["der", "und", "haus", "welche"]) + str(pick.randint(1, 9)) + "#$%" * (k % 3 == 0) for _ in range(40))
    frame = spark.createDataFrame([(k, make(k), ["de", "en"][k % 2], int(k % 3 > 0)) for k in range(300)], "doc_id long, text string, lang string, quality int")
    training = frame.filter("doc_id < 200")
    scored = quality_model.score_quality(frame, quality_model.train(training, training), ("doc_id", "quality")).filter("doc_id >= 200")
    assert scored.filter("predicted <> quality").isEmpty()
    told = language_id.predict_language(frame, language_id.train(training), ("doc_id", "lang")).filter("doc_id >= 200")
    assert told.filter("lang_pred <> lang").isEmpty()
    rules = quality_rules.learn_rules(training, training)
    judged = quality_rules.judge(frame.filter("doc_id >= 200 and quality = 0"), rules)
    assert rules and judged.filter("kept").isEmpty()


def test_texts_in_no_learned_language_are_told_apart(spark):
    pick = random.Random(5)
    parts = {"en": "the and ing tion er whi ch ou", "de": "der und ein sch keit ung ich zu", "xx": "qo vyk jaz wuq xim pfy kuv zog"}
    make = lambda lang: " ".join("".join(pick.choices(parts[lang].split(), k=pick.randint(1, 3))) for _ in range(pick.randint(5, 60)))
    rows = [(k, make(lang), lang) for k, lang in enumerate(["en", "de"] * 150 + ["xx"] * 30)]
    rows += [(k, "".join(pick.choices("abcdefghijklmnopqrstuvwxyz ", k=200)), "xx") for k in range(330, 360)]
    rows += [(360, "Мой дядя самых честных правил", "xx"), (361, "人人生而自由在尊严和权利上一律平等", "xx")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.predict_language(frame, language_id.train(frame.filter("doc_id < 200")), ("doc_id", "lang")).filter("doc_id >= 200")
    rows = found.collect()
    assert {(r.lang, r.lang_pred, r.fits) for r in rows if r.lang != "xx"} == {("en", "en", True), ("de", "de", True)}
    assert {(r.lang_pred in ("en", "de"), r.fits) for r in rows if r.lang == "xx"} == {(True, False)}


def test_main_text_leaves_side_matter_out():
    page = """<html><head><title>T</title></head><body><header><h2>Site</h2></header><nav><a href=x>Menu, more.</a></nav>
    <article><h1>Title &amp; more</h1><p>First  part, with <b>bold</b> text.<p>Second&#33;<div class="ad">Buy.</div><script>var a="</p>";</script></article>
    <div id="comments"><p>A reader, who says much more than the article does, on and on.</p></div><footer>&copy; X</footer></body></html>"""
    assert html_content.main_text(page) == "Title & more\nFirst part, with bold text.\nSecond!"
    assert [html_content.main_text(x) for x in (None, "", "<p", "<nav>a</nav>", "plain")] == ["", "", "<p", "", "plain"]


@pytest.mark.parametrize("wrapper", ['class="page has-sidebar"', 'class="content no-comments"', 'class="social"', 'id="search"'])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_main_text_keeps_an_article_in_an_element_with_a_side_name(wrapper, tag):
    long = "A paragraph of the article, which is long enough, says a few things, and then ends."
    page = f"""<body><div class="cookie">We use cookies, as most do.</div><div {wrapper}><{tag}><h2 id="related-work">Related work</h2><p>{long}</p>
    <h2 id="search">Search</h2><p id="comments">{long}</p><h3><span id="share">Share</span></h3><p>{long}<span class="ad">Buy.</span></p></{tag}></div>
    <div id="comments"><p>Nice.</p></div></body>"""
    assert html_content.main_text(page).split("\n") == ["Related work", long, "Search", long, "Share", long]


def test_archives_return_every_payload(spark, tmp_path):
    same = "<p>" + "x" * 200
    pages = [(3, "u", same), (1, None, same), (2, "v", None), (4, "w", "short"), (5, "w", "short"), (6, "é", "漢\r\n\r\n字")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r["page_id"]: r for r in warc_bundles.read_bundles(warc_bundles.write_bundles(frame, str(tmp_path / "warc"))).collect()}
    for page_id, url, html in pages:
        payload, got = (html or "").encode(), rows[page_id]
        assert (got["url"], got["payload_bytes"], got["payload_digest"]) == (url, len(payload), hashlib.sha256(payload).hexdigest())
        assert (got["record_type"], got["refers_to"]) == (("revisit", 1) if page_id == 3 else ("response", None))
    bundle = next((tmp_path / "warc").glob("*.zst")).read_bytes()
    assert sum(size for size, _ in warc_bundles.read_seek_table(bundle)) < len(bundle)


def test_empty_tables_give_empty_results(nothing):
    ranks = byte_bpe.read_ranks()
    labels = nothing.select("doc_id", F.lit(1).alias("quality"))
    results = [
        near_copies.near_copies(nothing), scaled_sketches.fingerprints(nothing), byte_bpe.encode(nothing, ranks),
        source_mix.mix(source_mix.with_sizes(nothing)), quality_rules.judge(nothing, quality_rules.learn_rules(nothing, labels)),
        quality_model.score_quality(nothing, quality_model.train(nothing, labels)), language_id.predict_language(nothing, language_id.train(nothing)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
