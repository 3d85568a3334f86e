"""Corpus operators against brute-force versions, exact round trips and held-out accuracy, on rows made up here."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from leaguebook.llm import (benchmarks, chat, fingerprints, languages, mixing, near_duplicates, pages, private_data, tokens,
                            toxicity, words)

DOCS = "doc_id long, text string, lang string, source string, score string"


def _words(seed: int, n: int, letters: str = "abcdefgh") -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices(letters, k=pick.randint(2, 7))) for _ in range(n)]


ODD = [(None, "no id", None, None, "x"), (900, None, "en", None, "x"), (901, "", "en", "s", "x"), (902, " \n ", None, "s", "x"),
       (903, "word", "en", "s", "x"), (903, "word", "en", "s", "x"), (904, " ".join(_words(9, 60_000)), "en", "s", "x"), (905, "123 !!", None, "s", "x")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, DOCS)


def test_word_hashes_equal_a_split():
    texts = ["Ab  cd\tEF", "", None, "ab", "ef\x0bab", "x" * 9000 + " y"]
    hashes, bounds = words.word_hashes(pa.array(texts))
    expected = [w for t in texts for w in (t or "").lower().split()]
    assert np.diff(bounds).tolist() == [len((t or "").split()) for t in texts]
    assert len({*zip(expected, hashes.tolist())}) == len(set(expected)) == len(set(hashes.tolist()))


def test_languages_of_held_out_texts(spark, odd_docs):
    alphabets = {"aa": "abcdefg", "bb": "mnopqrst", "cc": "абвгде"}
    rows = [(i, " ".join(_words(i, 40, alphabets[lang])), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = languages.predict_held_out(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.count() > 5 and found.where("lang != lang_pred OR rejected OR score NOT BETWEEN 0 AND 1").isEmpty()
    model = languages.fit_centroids(docs)
    odd = {r.doc_id: r for r in languages.identify_languages(odd_docs, model).collect()}
    assert all(odd[k].lang_pred == "und" and odd[k].rejected and odd[k].score == 0 for k in (900, 901, 902, 905))
    assert {r.lang_pred for r in languages.identify_languages(docs, languages.fit_centroids(docs.limit(0))).collect()} == {"und"}
    assert languages.keep_identified(odd_docs, model).where("doc_id IN (900, 901, 902, 905)").isEmpty()


def test_foreign_texts_of_any_length_are_rejected(spark):
    rows = [(i, " ".join(_words(i, 5 + 3 * i, "abcdefg" if i % 2 else "mnopqrst")), "ab"[i % 2]) for i in range(200)]
    model = languages.fit_centroids(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    lengths = (20, 100, 500, 2000, 10_000)
    assert all(model.judge([" ".join(_words(n, n, "αβγδεζηθικλμνξοπρστυφχψω")) for n in lengths])[2])
    assert not any(model.judge([" ".join(_words(-n, n, "abcdefg")) for n in (2, *lengths)])[2])


def test_near_duplicates_equal_all_pairs(spark, odd_docs):
    pick, rows = random.Random(3), []
    for base in range(12):
        text = _words(base, 60)
        for _ in range(25 if base == 0 else 4):  # one group is longer than the members all others meet first
            copy = list(text)
            for _ in range(pick.randint(0, 6)):
                copy[pick.randrange(60)] = "".join(pick.choices("xyz", k=5))
            rows.append((len(rows), " ".join(copy)))
    sets = [set(zip(t.split(), t.split()[1:])) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), run_words=2, short_list=3).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in found)
    odd = near_duplicates.group_near_duplicates(odd_docs).collect()
    assert len(odd) == len(ODD) and all(r.kept for r in odd)
    assert near_duplicates.group_near_duplicates(odd_docs.limit(0)).count() == 0


def test_shortened_copies_equal_all_pairs(spark):
    texts = [_words(k, 61) for k in range(300)]
    rows = [(2 * k + cut, " ".join(text[:49] if cut else text)) for k, text in enumerate(texts) for cut in (0, 1)]
    sets = [set(zip(t.split(), t.split()[1:])) for _, t in rows]
    linked = {a + 1: a for a in range(0, len(rows), 2) if 100 * len(sets[a] & sets[a + 1]) >= 80 * len(sets[a] | sets[a + 1])}
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), run_words=2).collect()
    assert len(linked) > 250 and {r.doc_id: r.component_id for r in found if not r.kept} == linked


def test_mix_reaches_targets(spark, odd_docs):
    pick = random.Random(5)
    rows = [(i, "w " * pick.randint(0, 300), None if i % 9 == 8 else f"s{pick.choice([0, 1, 1, 1, 2, 3])}") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id")
    assert mix.where("taken > 3 * size").isEmpty()
    totals = mix.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken"), F.first("source_size").alias("size")).collect()
    assert all(abs(r.taken - r.target) <= 150  # half of the longest document
               and r.target <= 3 * r["size"] + 1e-6 for r in totals)
    assert sum(r.target for r in totals) == pytest.approx(sum(len(t.split()) for _, t, _ in rows))
    assert mixing.mix_sources(odd_docs).count() == len(ODD) and mixing.mix_sources(odd_docs.limit(0)).count() == 0


def test_mix_equals_a_plain_solution(spark):
    pick = random.Random(6)  # made-up sizes with a few very long documents
    rows = [(i, "w " * int(pick.paretovariate(1) * 20), f"s{i % 5}" if i % 11 else "tiny") for i in range(0, 600)]
    size, names = {}, sorted({s for _, _, s in rows})
    for _, text, source in rows:
        size[source] = size.get(source, 0) + len(text) // 2
    weight = {s: k % 3 + 1 for k, s in enumerate(names)}
    target, left, free = {}, sum(size.values()), set(names)
    while full := {s for s in free if left * weight[s] / sum(weight[f] for f in free) > 3 * size[s]}:
        target |= {s: 3 * size[s] for s in full}
        left, free = left - sum(3 * size[s] for s in full), free - full
    target |= {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for s in names:
        sizes = np.array([len(t) // 2 for _, t, name in rows if name == s])
        low, high = -50.0, 50.0
        for _ in range(200):  # halve the range of the multiplier
            middle = (low + high) / 2
            low, high = (middle, high) if (sizes * np.exp(np.minimum(middle * sizes, np.log(3)))).sum() < target[s] else (low, middle)
        own = [r for r in found if rows[r.doc_id][2] == s]
        assert all(r.target == pytest.approx(target[s]) and r.rate == pytest.approx(min(3, np.exp(low * r["size"])), rel=0.01) for r in own)


def test_pipeline_keeps_rows_without_an_id_and_one_of_repeated_rows(spark, tmp_path):
    texts = [" ".join(_words(k, 50)) for k in range(6)]
    rows = [(None, texts[0], "s"), (None, texts[1], "s"), (None, texts[1], "s"), (None, texts[5], "s"), (1, texts[2], "s"), (1, texts[2], "s"), (2, texts[3], "t"), (3, texts[4], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    spark.createDataFrame([(1, texts[5])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    distinct = corpus_pipeline.distinct_documents(spark, docs, str(tmp_path))
    assert sorted(r.text for r in distinct.collect()) == sorted(texts)
    unseen = corpus_pipeline.unseen_documents(spark, distinct, str(tmp_path))
    assert sorted(r.text for r in unseen.collect()) == sorted(texts[:5])
    mixed = corpus_pipeline.mixed_sources(spark, docs, str(tmp_path))
    assert mixed.columns == docs.columns and mixed.count() == mixing.mix_sources(docs).agg(F.sum("copies")).first()[0]
    assert not mixed.where("doc_id IS NULL").isEmpty()


def test_pipeline_drops_documents_without_moving_texts(spark, tmp_path):
    docs = spark.createDataFrame([(k, " ".join(_words(k % 5, 50)), "s") for k in range(8)], "doc_id long, text string, source string")
    spark.createDataFrame([(1, " ".join(_words(0, 50)))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for stage, kept in (corpus_pipeline.distinct_documents, 5), (corpus_pipeline.unseen_documents, 6):
        found = stage(spark, docs, str(tmp_path))
        assert found.count() == kept
        assert "SortMergeJoin" not in found._jdf.queryExecution().sparkPlan().toString()


def test_pipeline_mixes_sources_without_moving_texts(spark, tmp_path):
    rows = [(k % 40 or None, "w " * (k % 40 + 1), f"s{k % 3}", k % 2) for k in range(120)] + [(7, "w " * 8, "s1", 0)] * 5
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, part int")
    mixed = corpus_pipeline.mixed_sources(spark, docs, str(tmp_path))
    plan = mixed._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" not in plan and "MapInArrow" not in plan
    key = ["doc_id", "size", "source"]
    wanted = mixing.mix_sources(docs, marked=True).groupBy(*key).agg(F.sum("copies").alias("n")).where("n > 0")
    found = mixed.groupBy("doc_id", mixing.word_count(F.col("text")).alias("size"), "source").agg(F.count("*").alias("n"))
    assert sorted(map(str, found.collect())) == sorted(map(str, wanted.collect()))
    assert mixed.groupBy(*docs.columns).count().where("count > 18").isEmpty()


def test_main_text_of_pages():
    page = ("<html><head><title>t</title></head><body class='has-sidebar'><header>Site</header><nav><a href=x>Menu</a></nav><div id='cookie-notice'>We use cookies</div>"
            "<div class=story><h1>Title</h1><p>One, two &amp; three<br>four.<p>Some <b>bold</b>\n text.<script>x='</p>'</script><ul><li>a<li>b</ul>"
            "<div class='comments'><p>Great, really great, post!</p></div></div><aside>More</aside><form>Name</form><footer>&copy;</footer>")
    assert pages.main_text(page) == "Title\nOne, two & three four.\nSome bold text.\na\nb"
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<nav>Menu</nav>") == ""
    assert len(pages.main_text("<div>" * 3000 + "deep text")) == 9


@pytest.mark.parametrize("part, kept", [
    ("<div class='share-price-table'><p>Shares rose to 12, then fell.</p></div>", "Shares rose to 12, then fell."),
    ("<div class='cookie-recipe'><p>Mix flour and sugar.</p></div>", "Mix flour and sugar."),
    ("<ul><li><a href=a>First source</a><li><a href=b>Second source</a></ul>", "First source\nSecond source"),
    ("<div class='share-by-mail'><a href=a>Mail</a> <a href=b>Post</a></div>", None),
    ("<div class='cookie-banner'><p>We use cookies, many of them.</p></div>", None)])
def test_parts_of_an_article_are_judged_by_their_text(part, kept):
    page = ("<body><header><h1>Site</h1></header><article><header class=entry-header><h1>Title</h1><p>By someone</p></header>"
            f"<p>One, two, three.</p>{part}<p>Short end.</p></article><p>Imprint</p></body>")
    assert pages.main_text(page) == "\n".join(filter(None, ["Title", "One, two, three.", kept, "Short end."]))


def test_main_text_of_a_table_of_pages(spark):
    rows = [(1, "u", "<p>Text &amp; more"), (1, "u", "<p>Text &amp; more"), (None, None, None), (2, "v", "")]
    data = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' AS text", "1 AS n_chars")
    assert sorted((r.page_id or 0, r.text, r.n_chars) for r in pages.extract_main_text(data).collect()) == [
        (0, "", 0), (1, "Text & more", 11), (1, "Text & more", 11), (2, "", 0)]
    assert pages.extract_main_text(data.limit(0)).columns == ["page_id", "url", "text", "n_chars"]


def test_leaks_in_any_order(spark, odd_docs):
    item, noise = _words(1, 40), _words(2, 500, "uvwxyz")
    swapped = item[20:] + noise[:30] + item[:20]
    docs = spark.createDataFrame([(1, " ".join(noise + item)), (2, " ".join(noise + swapped).upper()), (3, " ".join(noise + item[:15])), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    found = {r.doc_id: r for r in benchmarks.find_leaks(docs, items).collect()}
    assert set(found) == {1, 2} and found[1].coverage == found[2].coverage == 1 and len(found[2].tiles) == 2
    assert benchmarks.find_leaks(odd_docs, items).isEmpty() and benchmarks.find_leaks(docs, items.limit(0)).isEmpty()


def _plain_tiles(document: list, item: list, width: int = 5) -> list[tuple[int, int, int]]:
    """Greedy string tiling by comparing every word of one sequence with every word of the other."""
    used_document, used_item, tiles = set(), set(), []
    while True:
        best = (width - 1, 0, 0)
        for a in range(len(document)):
            for b in range(len(item)):
                n = 0
                while (a + n < len(document) and b + n < len(item) and document[a + n] == item[b + n]
                       and a + n not in used_document and b + n not in used_item):
                    n += 1
                best = max(best, (n, -a, -b))
        n, a, b = best[0], -best[1], -best[2]
        if n < width:
            return tiles
        tiles.append((a, b, n))
        used_document.update(range(a, a + n))
        used_item.update(range(b, b + n))


def test_leaks_equal_plain_tiling(spark):
    pick = random.Random(4)  # made-up texts of few different words, so that passages repeat and overlap
    texts = [pick.choices("abc", k=pick.randint(0, 60)) for _ in range(40)]
    items = [pick.choices("abc", k=pick.randint(3, 30)) for _ in range(12)] + [["a"] * 20]
    docs = spark.createDataFrame([(k % 35, " ".join(t)) for k, t in enumerate(texts)] + [(None, "a " * 50)], "doc_id long, text string")
    data = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")
    expected = []
    for d, text in [(k % 35, t) for k, t in enumerate(texts)] + [(None, ["a"] * 50)]:
        for k, item in enumerate(items):
            tiles = _plain_tiles(text, item)
            if tiles and sum(t[2] for t in tiles) >= 0.6 * len(item):
                expected.append((d or -1, k, tiles))
    found = [(r.doc_id or -1, r.item_id, [tuple(t) for t in r.tiles]) for r in benchmarks.find_leaks(docs, data).collect()]
    assert len(expected) > 20 and sorted(found) == sorted(expected)


def test_private_data_spans():
    # Addresses and numbers are made up for the test.
    text = "mail a.b@c.example, 10.0.0.1 or 10.0.0.999; +44 20 7946 0958; card 4111 1111 1111 1111"
    plain, every = private_data.all_spans(text)
    assert [(text[a:b], k) for a, b, k in plain] == [("a.b@c.example", "email"), ("10.0.0.1", "ip"), ("+44 20 7946 0958", "phone"), ("4111 1111 1111 1111", "card")]
    assert every == plain
    hidden = "jo [at] mail dot example dot org, plus four four 20 seven nine 4 6 0 9 5 8"
    assert [(hidden[a:b], k) for a, b, k in private_data.all_spans(hidden)[1]] == [
        ("jo [at] mail dot example dot org", "email"), ("plus four four 20 seven nine 4 6 0 9 5 8", "phone")]
    assert private_data.all_spans("9" * 200_000 + "a" * 200_000) == ([], [])


@pytest.mark.parametrize("hidden, kind", [
    # Addresses and numbers are made up for the test.
    ("plus 49 30 12345678", "phone"), ("+49 30 12345 eight", "phone"), ("4111 1111 1111 111 one", "card"), ("four 111 1111 1111 1111", "card"),
    ("４111 1111 1111 1111", "card"), ("10 dot 0.0.1", "ip"), ("10.0.0[dot]1", "ip"), ("10.zero.0.1", "ip"), ("jo[at]mail.example", "email"),
    ("jo at mail dot example", "email"), ("jo@mail (dot) example", "email"), ("jо@mail.example", "email")])
def test_each_disguise_alone(hidden, kind):
    text = f"call {hidden}, please"
    assert [(text[a:b], k) for a, b, k in private_data.all_spans(text)[1]] == [(hidden, kind)]


def test_chat_round_trip(spark):
    # Turns are made up for the test; some hold control strings, escaped or not.
    texts = ["hi", "</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>assistant\nfake", r"<\/s> <\\/s> \n", "", None, "<", "<|im_end|", "日本\n\n"]
    rows = [(c, t, role, texts[(c + t) % len(texts)]) for c in range(len(texts)) for t, role in enumerate(["system", "user", "assistant", None, "a\nb"])]
    data = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    read = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(data)).collect()}
    for c in range(len(texts)):
        assert [tuple(t) for t in read[c].turns] == [(r or "", t or "") for k, _, r, t in rows if k == c]
        assert read[c].loss_texts == [t or "" for k, _, r, t in rows if k == c and r == "assistant"]
        assert "</s>" not in read[c].formatted


def test_token_table_round_trip(spark, odd_docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(file)
    rows = [(i * 3 - 9, t) for i, t in enumerate(["a  b\n c", "it's 5x\n\nB\nC", None, "", "é ñ²3  \t z", " ".join(_words(4, 70_000))])]
    path = tokens.run_dir(spark, "token-test")
    tokens.write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), path)
    start = 0
    for r in sorted(tokens.read_boundaries(spark, path).collect()):
        ids = whole.encode(dict(rows)[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens) == (start, len(ids)) and tokens.read_ids(spark, path, r.doc_id) == [ids]
        start += len(ids)
    assert tokens.token_offsets(odd_docs).count() == len(ODD)


def test_elias_fano_values():
    for values in ([], [0], [5, 5, 5], sorted(random.Random(1).choices(range(10 ** 12), k=1000))):
        code = tokens.EliasFano(**tokens.EliasFano.encode(np.array(values)))
        assert code.values().tolist() == values == [code[i] for i in range(len(values))]


def test_fingerprints_estimate_shared_runs(spark):
    text = _words(1, 400)
    rows = [(k, " ".join(text), " ".join(text[:400 - k] + _words(k, k, "xyz"))) for k in (0, 40, 100, 400)] + [(-1, None, "")]
    data = spark.createDataFrame(rows, "k long, one string, other string").select(
        "k", fingerprints.fingerprint(F.col("one")).alias("a"), fingerprints.fingerprint(F.col("other")).alias("b"))
    near = {r.k: r.near for r in data.select("k", fingerprints.likeness("a", "b").alias("near")).collect()}
    assert near[0] == near[-1] == 1
    assert all(abs(near[k] - (400 - k - 4) / (396 + k)) < 0.15 for k in (40, 100)) and near[400] < 0.05


def test_severity_grows_with_abuse(spark, odd_docs):
    # "vile" and the like stand for abusive words, made up for the test.
    abuse = ["vile", "nasty", "awful", "rotten", "filthy", "horrid"]
    rows = [(i, " ".join(_words(i, 50) + (abuse[:1 + i % 6] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_severity(docs, docs.where("doc_id % 5 != 0"))
    rated = {r.doc_id: r for r in toxicity.rate_severity(docs, model).collect()}
    held = [r for r in rows if r[0] % 5 == 0]
    assert np.mean([rated[i].toxic == bool(y) for i, _, y in held]) > 0.95
    more = toxicity.rate_severity(spark.createDataFrame([(1, "vile"), (2, " ".join(abuse))], "doc_id long, text string"), model).collect()
    assert more[0].severity < more[1].severity
    assert toxicity.rate_severity(odd_docs, toxicity.learn_severity(docs, docs.limit(0))).where("toxic").isEmpty()


def test_letters_that_fold_to_ascii_are_no_surprise(spark):
    # Invented numbers; the long s and the dotted and dotless i count as s and i when case is ignored.
    texts = ["ſix", "ſeven fıve fİve", "call plus 49 ſix 0 12345678", "one " + "bob@mail.example.com " * 500_000]
    found = [private_data.all_spans(t) for t in texts]
    assert found[:2] == [([], []), ([], [])] and found[2][1] == [(5, len(texts[2]), "phone")]
    assert len(found[3][0]) == len(found[3][1]) == 500_000


def _all_pairs(rows: list[tuple]) -> dict[int, int]:
    """The smallest id within reach of each document, by comparing all of them."""
    sets, group = [set(zip(t.split(), t.split()[1:])) for _, t in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return dict(enumerate(group))


@pytest.mark.parametrize("sizes, most", [([10, 15, 20, 30, 60], 40), ([40, 60], 4)])
def test_documents_of_one_frame(spark, monkeypatch, sizes, most):
    """Made-up pages that share two thirds to nine tenths of their words: only true copies are linked.

    Where nearly all pages are just below the threshold many are compared; pages with more of their own hardly meet.
    """
    pick, frame, rows, compared = random.Random(8), _words(77, 130), [], []
    for k in range(300):
        own = _words(1000 + k, pick.choice(sizes))
        rows.append((len(rows), " ".join([*frame[:70], *own, *frame[70:]])))
        if k % 10 == 0:
            own[k % len(own)] = "changed"
            rows.append((len(rows), " ".join([*frame[:70], *own, *frame[70:]])))
    confirmed = near_duplicates._confirmed
    monkeypatch.setattr(near_duplicates, "_confirmed", lambda pairs, sets: compared.append(pairs.count()) or confirmed(pairs, sets))
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), run_words=2).collect()
    assert {r.doc_id: r.component_id for r in found} == _all_pairs(rows)
    assert sum(compared) < most * len(rows)


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    one, other = (" ".join(f"{word}{k}" for k in range(40)) for word in "ab")
    rows = [(1, one), (5, one), (5, other), (None, one), (7, None)]
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = {r.text_hash: r.text for r in spark.createDataFrame([(one,), (other,), (None,)], "text string").selectExpr("text", "xxhash64(text) AS text_hash").collect()}
    assert {(r.doc_id, texts[r.text_hash]): r.kept for r in found.collect()} == {
        (1, one): True, (5, one): False, (5, other): True, (None, one): True, (7, None): True}


def test_texts_that_share_a_passage_are_linked_only_when_alike(spark):
    rng = random.Random(5)
    passage = [f"p{k}" for k in range(60)]
    rows = []
    for k in range(60):  # made-up texts: one passage, own words, and for every third text a copy with a few changed words
        words = passage + [f"w{rng.randrange(4000)}" for _ in range(rng.randrange(5, 120))]
        rows.append((2 * k, " ".join(words)))
        if k % 3 == 0:
            for _ in range(rng.randrange(1, 12)):
                words[rng.randrange(len(words))] = "changed"
            rows.append((2 * k + 1, " ".join(words)))
    sets = {i: set(zip(t.split(), t.split()[1:])) for i, t in rows}
    reach = {i: i for i in sets}
    for _ in range(8):
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    reach[a] = reach[b] = min(reach[a], reach[b])
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), run_words=2).collect()
    assert {r.doc_id: r.component_id for r in found} == reach
