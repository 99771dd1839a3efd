"""The corpus operators against brute force, round trips and held-out labels, on rows built here.

All texts are made up for the tests.
"""

import os
import random
import time
import zlib

import numpy as np
import pytest

import corpus_pipeline
from wordcell.llm import (decontamination, html_text, language, mixing, repeats, sharding, shingle_join, token_files,
                          toxicity, vector_index)
from wordcell.storage import new_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, node string, score double"
VOCABULARY = {"aa": "stone river cloud window garden letter paper silver quiet morning under basket candle".split(),
              "bb": "grün straße öffnen zwölf brücke früh schön wärme löffel müde spät kühl höhle".split()}


def words(rng, n, lang="aa"):
    return [rng.choice(VOCABULARY[lang]) + rng.choice("abcdefgh") * rng.randint(0, 2) for _ in range(n)]


def table(spark, texts):
    return spark.createDataFrame([(*row, len(row[1] or ""), 1, "x", 0.5) for row in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    rows = [(i, " ".join(words(rng, rng.randint(1, 150), lang)), lang, f"s{i % 3}") for i in range(60) for lang in ["ab"[i % 2] * 2]]
    base = words(rng, 160)
    for i in range(60, 70):  # near copies
        copy = list(base)
        copy[rng.randrange(160)] = f"changed{i}"
        rows.append((i, " ".join(copy), "aa", "s0"))
    rows += [(70, "ab" * 450, "aa", "s1"), (71, " ".join(base), None, None), (72, " ".join(base), "aa", "s2")]
    rows += [(73, None, "aa", "s0"), (74, "", "aa", None), (75, " \t\n", None, "s1"), (76, "1234 !!", "aa", "s1"),
             (77, "ß😀" * 300, "bb", "s1"), (78, " ".join(words(rng, 20_000)), "aa", "s1")]
    return rows + [rows[5], rows[5], (None, "no key here", None, None), (None, None, None, None)]


def by_key(rows):
    return sorted(rows, key=repr)


def test_repeats_match_brute_force(spark, texts):
    bodies = [(row[0], (row[1] or "").encode()) for row in texts if row[0] != 78]
    size, seen = repeats.REPEAT_BYTES, {}
    for _, body in bodies:
        for at in range(len(body) - size + 1):
            seen[body[at : at + size]] = seen.get(body[at : at + size], 0) + 1
    expected = []
    for key, body in bodies:
        gone = np.zeros(len(body), bool)
        for at in range(len(body) - size + 1):
            if seen[body[at : at + size]] > 1:
                gone[at : at + size] = True
        expected.append((key, len(body), bytes(np.frombuffer(body, np.uint8)[~gone])))
    found = repeats.remove_repeats(table(spark, [row for row in texts if row[0] != 78])).collect()
    assert by_key((r["doc_id"], r["n_bytes"], bytes(r["kept"])) for r in found) == by_key(expected)
    assert all(r["n_bytes"] - len(r["kept"]) == sum(s["stop"] - s["start"] for s in r["spans"]) for r in found)


def test_similar_groups_match_brute_force(spark, texts):
    sets = []
    for key, text, *_ in texts:
        w = (text or "").lower().split()
        sets.append((key, {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()))
    group = list(range(len(sets)))
    for a, (_, one) in enumerate(sets):
        for b, (_, two) in enumerate(sets[:a]):
            if one and two and 100 * len(one & two) >= 75 * len(one | two):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    smallest = [min((k for (k, _), g in zip(sets, group) if g == own and k is not None), default=None) for own in group]
    found = shingle_join.similar_groups(table(spark, texts)).collect()
    assert by_key(map(tuple, found)) == by_key((k, len(s), c) for (k, s), c in zip(sets, smallest))


def test_linked_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(700, 16))
    vectors[300:500] = vectors[0] + rng.normal(size=(200, 16)) * 0.12
    vectors[500:560] = vectors[1]
    vectors = vectors.astype(np.float32)
    unit = vector_index.unit_rows(vectors)
    near = unit @ unit.T >= vector_index.LEAST_COSINE
    np.fill_diagonal(near, False)
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, []), (905, [float("inf")] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    found = {r["vec_id"]: r for r in vector_index.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert len(found) == len(rows)
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i for i, _ in odd)
    counts = np.array([found[i]["n_links"] for i in range(700)])
    assert (counts <= near.sum(1)).all() and counts.sum() >= 0.95 * near.sum()
    assert all(found[i]["component_id"] == 1 for i in range(500, 560))


def test_vectors_of_several_lengths(spark):
    rows = [(i, [float(i % 3 == k) for k in range(3 + i % 2)]) for i in range(12)]
    found = vector_index.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert by_key(map(tuple, found)) == by_key((i, 1, i % 6) for i in range(12))


def test_token_files_round_trip(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, folder = Tokenizer.from_file(path), new_path(spark, "tokens")
    token_files.write_token_files(table(spark, texts), folder, path, end_id=2)
    found = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert [r["doc_id"] for r in found] == sorted((t[0] for t in texts), key=lambda k: -1 if k is None else k)
    expected = []
    for key, text, *_ in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((key, len(ids), zlib.crc32(ids.tobytes())))
    assert by_key((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in found) == by_key(expected)
    assert [r["start"] for r in found] == np.cumsum([0, *(r["n_tokens"] for r in found)])[:-1].tolist()


def test_languages_of_unseen_texts(spark, texts):
    rng = random.Random(9)
    fitted = language.fit_dictionaries(table(spark, texts))
    unseen = [(i, " ".join(words(rng, 40, lang)), lang, None) for i in range(40) for lang in ["ab"[i % 2] * 2]]
    found = {r["doc_id"]: r["lang"] for r in language.identify_languages(table(spark, unseen), fitted).collect()}
    assert sum(found[i] == lang for i, _, lang, _ in unseen) >= 39
    odd = language.identify_languages(table(spark, [(1, None, None, None), (2, "12 !", None, None), (3, "½ ²", None, None)]), fitted).collect()
    assert {(r["lang"], r["score"]) for r in odd} == {("und", 0.0)}


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(11)

    def document(i):
        body = words(rng, 120)
        if i % 4 == 0:
            body[50:50] = ["vilethug", "grubface", "nastywort"] * 3
        return i, " ".join(body), None, None

    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.fit(table(spark, [document(i) for i in range(200)]), labels)
    rows = [document(i) for i in range(200, 260)] + [(300, None, None, None), (301, "", None, None)]
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(table(spark, rows), model).collect()}
    assert all((found[i]["score"] >= toxicity.THRESHOLD) == (i % 4 == 0 and i < 260) for i in found if i != 300)
    assert found[300]["score"] == found[301]["score"] == min(r["score"] for r in found.values())


def test_maximal_runs():
    # The example of Ruzzo and Tompa's paper.
    runs = toxicity.maximal_runs(np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5.0]))
    assert runs == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]


def test_benchmark_passages_with_substituted_words(spark, texts):
    rng = random.Random(13)
    item = words(rng, 40, "bb")
    changed = list(item)
    changed[9], changed[22] = "other", "words"
    rows = texts + [(100, " ".join(words(rng, 50) + changed + words(rng, 50)), None, None)]
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "")], "item_id long, text string")
    found = decontamination.find_passages(table(spark, rows), items).collect()
    assert [tuple(r) for r in found] == [(100, [1], 38)]


def test_benchmark_quotations_and_shifted_words(spark):
    item, long = [f"item{i}" for i in range(38)], [f"long{i}" for i in range(120)]
    shifted = [word if i % 6 else f"other{i}" for i, word in enumerate(item[:30])]
    shifted[14:14] = ["inserted"]
    around = [f"around{i}" for i in range(60)]
    rows = [(i, " ".join(around + middle + around), None, None) for i, middle in enumerate(
        [long[20:55], shifted, item[:12], item[:6] + around * 3 + item[6:12] + around * 3 + item[12:18] + around * 3 + item[18:24]])]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(long))], "item_id long, text string")
    found = decontamination.find_passages(table(spark, rows), items).collect()
    assert by_key(map(tuple, found)) == [(0, [2], 35), (1, [1], 25)]


def test_mix_reaches_its_targets(spark, texts):
    quality = spark.createDataFrame([(1, 1), (1, None), (None, 1), (4, 0)], "doc_id long, quality int")
    rows = mixing.mix_sources(table(spark, texts), quality).collect()
    assert len(rows) == len(texts) and all(r["taken"] <= 3 * r["size"] for r in rows)
    assert by_key(rows) == by_key(mixing.mix_sources(table(spark, texts), quality).collect())
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own) / 2 + 1


def test_shards_move_rows_only_to_the_new_one(spark, texts):
    rows = sharding.assign_shards(table(spark, texts), [1.0] * 4).collect()
    assert len(rows) == len(texts)
    assert all(r["grown_shard"] in (r["shard"], 4) for r in rows)
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    more = {r["doc_id"]: r["shard"] for r in sharding.assign_shards(table(spark, texts), [1.0] * 5).collect()}
    assert all(more[r["doc_id"]] == r["grown_shard"] for r in rows)


def test_main_text_of_pages(spark):
    page = ("<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href=/>Menu</a></nav>"
            "<div class='ad'>Buy</div><div class='post-{n}'><h1>Title&amp;</h1><p>One <b>two\n three<p>F&uuml;nf<br>six</div>"
            "<div class=comments><p>A reader wrote this long answer to the article</p></div><footer>End</footer>")
    rows = [(i, f"http://h.example/{i}", page.format(n=i)) for i in range(4)] + [(9, None, None), (10, "x", ""), (11, None, "plain")]
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: "Title&\n\nOne two three\n\nFünf six" for i in range(4)} | {9: "", 10: "", 11: "plain"}


def main_texts(spark, pages):
    rows = [(i, f"http://h{i}.example/", page) for i, page in enumerate(pages)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


def test_main_text_keeps_title_and_lead(spark):
    lead, long = "A lead that tells in one sentence what the text is about.", "The story goes on for a while. " * 40
    pages = [f"<body><div class=top>Welcome</div><div class=post><h1>Title</h1><div class=entry><p>{long}</div></div>",
             f"<body><div class=top>Welcome</div><div class=post><div class=lead>{lead}</div><div class=entry><p>{long}</div></div>",
             f"<body><main><h1>Title</h1><article><p>{long}</article></main>"]
    assert main_texts(spark, pages) == [f"{first}\n\n{long.strip()}" for first in ("Title", lead, "Title")]


def test_main_text_inside_wrappers_and_open_heads(spark):
    story, reply = "The story goes on for a while. " * 9, "A reader answers at length. " * 20
    pages = [f"<body><div class='layout with-sidebar'><article><p>{story}</article><div class=sidebar>Side</div></div>",
             f"<body><div id=page class='no-comments'><p>{story}</div>",
             f"<body><div class='wrap sidebar-right'><article><p>{story}</article><div class=comments><article>{reply}</article></div></div>",
             f"<body><div class='wrap sidebar-right'><p>{story}<div class=ad>Buy</div></div><p>Hello",
             f"<html><head><title>T</title><meta charset=utf-8><p>{story}",
             f"<html><head><title>T</title>{story}"]
    assert main_texts(spark, pages) == [story.strip()] * len(pages)


def test_main_text_keeps_sections_named_like_page_furniture(spark):
    body = ("<article><header><h1>Title</h1><p>By somebody</p></header><h2 id='social-impact'>Impact</h2><p class='share-price'>It rose.</p>"
            "<h2 class='section-header'>More</h2><section id='related-work'><p>Others did the same before.</p></section>"
            "<p class=ad>Buy</p><div class='ad-slot'>Buy more</div></article>")
    assert main_texts(spark, [f"<body>{body}"]) == ["Title\n\nImpact\n\nIt rose.\n\nMore\n\nOthers did the same before."]


def test_main_text_of_deeply_nested_pages():
    started = time.process_time()
    # Of nested adverts, those with at most half of the text go.
    for tag, kept in ("div", 9_000), ("b", 10_000), ("div class=ad", 4_500):
        page = html_text._Page(f"<{tag}>text</i>" * 10_000)
        assert html_text.main_text(page, None).count("text") == kept
    assert time.process_time() - started < 10


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    nothing = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [repeats.remove_repeats(docs), shingle_join.similar_groups(docs), mixing.mix_sources(docs, nothing),
               sharding.assign_shards(docs, [1.0, 2.0]), language.identify_languages(docs, language.fit_dictionaries(docs)),
               toxicity.score_toxicity(docs, toxicity.fit(docs, nothing)),
               decontamination.find_passages(docs, spark.createDataFrame([], "item_id long, text string")),
               vector_index.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
               html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string"))]
    assert all(r.count() == 0 for r in results)


def test_pipeline_stages(spark, texts, tiny):
    # Columns named like those that the stages use themselves.
    docs = table(spark, texts).selectExpr("*", "concat('k', doc_id) as key", "1 as row", "'t' as times", "'x' as _copy", "'y' as _rejected")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tiny)
        assert kept.columns == docs.columns, name
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        assert docs.where("row <> 1 or times <> 't' or _copy <> 'x' or _rejected <> 'y' or key <> concat('k', doc_id)").isEmpty()
        ids = [r["doc_id"] for r in docs.collect()]
        if name == "near_duplicates":
            assert len(set(ids) & {*range(60, 70), 71, 72}) == 1 and ids.count(5) == 1
            assert {73, 74, 75, 76, 77, 78} <= set(ids)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, tiny).count() == docs.count() > 0
