"""Text operators against brute force, exact round trips and planted cases, on odd rows."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabforge.llm import (exact_dedup, html_text, near_dedup, packing, passages, personal_data,
                          quality_model, quality_rules, source_mix, warc)
from tabforge.llm.token_ids import WordEncoder
from tabforge.llm.words import read_texts

LONG = " ".join(f"word{i}" for i in range(9000))
PASSAGE = " ".join(f"shared{i}" for i in range(60)) + "."
# Made-up texts: copies, near copies, empty, blank, null, very long and repeated rows.
ROWS = [(1, "a b c d e f", "x", 1), (2, "a b c d e f", "y", 2), (3, None, None, 3),
        (4, "", "x", 4), (5, LONG, "é", 5), (6, LONG + " end", "x", 6), (7, " \n\t ", "x", 7),
        (8, "one", "y", 8), (8, "one", "y", 8), (None, "no id here", None, None),
        (9, f"First line.\n{PASSAGE}\nlast", "x", 9), (10, f"Other.\n{PASSAGE}", "y", 10)]
SCHEMA = "doc_id long, text string, source string, text_sha256 long"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_match_brute_force(docs):
    found = {(r.doc_id, r.text_sha256): r for r in exact_dedup.label_copies(
        docs, block_bytes=64, block_key=lambda block: F.octet_length(block) % 3).collect()}
    assert len(found) == len({(i, t or "") for i, t, *_ in ROWS})
    for r in found.values():
        same = [i for i, t, *_ in ROWS if any(
            (t or "") == (u or "") for j, u, *_ in ROWS if j == r.doc_id)]
        assert r.group_size == len(same)
        assert r.keep_id == max((i for i in same if i is not None), default=None)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted({t or "" for _, t, *_ in ROWS})


def test_near_copies_link_what_is_similar_enough(docs):
    found = {r.doc_id: r for r in near_dedup.label_near_copies(docs).collect()}
    assert found[6].component_id == found[5].component_id == 5
    assert found[2].component_id == 1 and not found[2].kept
    assert found[10].component_id == 9
    assert all(found[i].component_id == i and found[i].n_shingles == 0 for i in (3, 4, 7))
    kept = near_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 3, 4, 5, 7, 8, 9, None}


def test_connected_nodes_get_their_smallest_node(spark):
    rng = np.random.default_rng(5)
    links = [(i, i + 1) for i in range(100, 140)] + [(200, i) for i in range(201, 230)]
    links += [tuple(sorted(map(int, rng.choice(90, 2, False)))) for _ in range(45)]
    found = {r.node: r.root for r in near_dedup.connect(
        spark.createDataFrame(links, "a long, b long")).collect()}
    wanted = {node: node for link in links for node in link}
    for _ in wanted:
        for a, b in links:
            wanted[a] = wanted[b] = min(wanted[a], wanted[b])
    assert found == wanted


def _texts_on_one_template():
    # Made-up texts on one template, about 60% alike, in pairs that are over 80% alike.
    rows = []
    for pair in range(60):
        words = [f"t{i}" for i in range(300)] + [f"p{pair}_{i}" for i in range(70)]
        for copy in range(2):
            own = list(words)
            for i in (20, 110, 200, 320):
                own[i + pair % 7 + 9 * copy] = f"x{pair}_{copy}_{i}"
            rows.append((2 * pair + copy, " ".join(own)))
    return rows


def test_no_close_pair_of_one_template_is_lost(spark):
    rows = _texts_on_one_template()
    found = near_dedup.label_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - i % 2 for i, _ in rows}


def test_every_comparison_of_near_copies_shares_one_fetch_of_texts(spark, monkeypatch):
    rows, fetches, fetch = _texts_on_one_template(), [], near_dedup._texts_of
    monkeypatch.setattr(near_dedup, "_texts_of", lambda *args: fetches.append(1) or fetch(*args))
    odd = [(None, rows[4][1]), rows[7], (500, None), (501, " \n")]
    found = near_dedup.label_near_copies(
        spark.createDataFrame(rows + odd, "doc_id long, text string")).collect()
    wanted = {(i, i - i % 2, 1 + (i == 7)) for i, _ in rows}
    wanted |= {(None, 4, 1), (500, 500, 1), (501, 501, 1)}
    assert {(r.doc_id, r.component_id, r.copies) for r in found} == wanted
    assert len(found) == len(wanted) and len(fetches) == 1


def test_archives_give_back_every_page_and_single_records(spark, scratch):
    pages = spark.createDataFrame([(1, "http://a", "<p>é</p>"), (2, None, "<p>é</p>"),
                                   (3, "http://c", None), (4, "http://d", ""), (5, "e", LONG)],
                                  "page_id long, url string, html string").repartition(2)
    index = warc.write_archives(pages, scratch)
    found = {r.page_id: r for r in warc.read_archives(index, scratch).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3),
        5: ("response", None)}
    assert found[1].html == "<p>é</p>" and found[5].html == LONG and found[2].payload_bytes == 9
    some = warc.read_archives(index.filter("page_id in (1, 5)"), scratch).collect()
    assert {r.html for r in some} == {"<p>é</p>", LONG}


def test_plain_personal_data_equals_the_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    # Made-up addresses, some malformed on purpose.
    for text in ("a@b.c_d@e.f", "x@@y.z", "@a.b", "m.n+o@p-q.r.s. t@u", "é1@é.x a@b..c", "a@b.c@d.e"):
        plain = [(a, b) for kind, a, b in personal_data.find_plain(text) if kind == "email"]
        assert plain == [m.span() for m in email.finditer(text)], text
    found = personal_data.find_plain("4111 1111 1111 1111, 1.2.3.256 10.0.0.1 +1 (555) 010-9999")
    assert found == [("ip", 31, 39), ("card", 0, 19), ("phone", 40, 57)]


def test_disguised_personal_data_maps_back_to_its_source():
    # Made-up contacts written the way people hide them.
    for text, hidden in (("write to ann at example dot com now", "ann at example dot com"),
                         ("é ann [at] example [dot] org!", "ann [at] example [dot] org"),
                         ("mаil@example.com", "mаil@example.com"),
                         ("mail@example.cо.uk", "mail@example.cо.uk"),
                         ("call plus one five five five zero one zero nine nine nine",
                          "plus one five five five zero one zero nine nine nine")):
        plain = personal_data.find_plain(text)
        spans = personal_data.find_disguised(text, plain)
        assert [text[a:b] for _, a, b in spans] == [hidden]
    assert personal_data.find_disguised("We met at noon and one of two left.", []) == []


def test_every_kind_of_disguise_is_enough_on_its_own():
    # Made-up addresses, each hidden in one way only.
    for text in ("john at example.com", "john (at) example.com", "john@example dot com",
                 "john@example [dot] com", "john@exam\u200bple.com", "john@ex\u0430mple.com",
                 "john\uff20example.com"):
        found = personal_data.find_disguised(text, personal_data.find_plain(text))
        assert ("email", 0, len(text)) in found, text
    assert personal_data.find_disguised("It opened at 3.5 percent.", []) == []


def test_sentences_with_web_addresses_hold_no_emails():
    for text in ("Look at github.com", "Visit us at example.com", "He arrived at Paris.Then left",
                 "The files are available at data.example.org today.", "Read more at example dot com"):
        assert personal_data.find_disguised(text, personal_data.find_plain(text)) == [], text


def test_spelled_digits_are_read_beside_digits_and_dots():
    # Made-up numbers, partly or wholly in words.
    for kind, text in (("ip", "one nine two dot one six eight dot one dot one"),
                       ("ip", "1 nine 2 dot one six 8 dot 1 dot one"),
                       ("ip", "192 dot 168.one.one"), ("phone", "+1 415 555 zero one two three"),
                       ("phone", "plus 1 four one five 555 0123"),
                       ("card", "4111 1111 1111 one one one one")):
        found = personal_data.find_disguised(f"It is {text}, ok", personal_data.find_plain(text))
        assert (kind, 6, 6 + len(text)) in found, text
    text = "One of us has 2 cats. Two more came."
    assert personal_data.find_disguised(text, []) == []


def test_classifier_separates_unseen_documents(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    scores = quality_model.scored_documents(spark, mid_dir).filter("held_out")
    rows = scores.join(labels.filter("quality is not null"), "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)


def test_repeated_passages_are_found_at_their_place(docs):
    found = [r for r in passages.find_repeated_passages(docs).collect() if r.doc_id == 10]
    assert [(r.start, r.end, r.n_words, r.kept_in) for r in found] == [
        (7, 7 + len(PASSAGE), 60, 9)]


def test_passages_may_begin_and_end_inside_sentences(spark):
    # Made-up texts: 54 shared words, in one sentence or in many, other words around them.
    for shared in (" ".join(f"w{i}" for i in range(54)),
                   " ".join(f"w{i}" + "." * (i % 9 == 8) for i in range(53)) + " end"):
        rows = [(1, f"One é {shared} goes on."), (2, f"é Quite another {shared} stops here."),
                (3, "same " * 120)]
        found = passages.find_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
        assert sorted((r.doc_id, r.start, r.end, r.n_words, r.kept_in) for r in found.collect()) == [
            (2, 16, 16 + len(shared), 54, 1), (3, 250, 599, 70, 3)]


def test_removing_passages_keeps_every_document_and_its_places(docs):
    found = passages.remove_repeated_passages(docs).collect()
    assert len(found) == len(ROWS)
    texts = {i: t or "" for i, t, *_ in ROWS}
    for r in found:
        assert r.text == "".join(texts[r.doc_id][p.start:p.end] for p in r.pieces)
        assert r.text == {6: " end", 10: "Other.\n"}.get(r.doc_id, texts[r.doc_id])


def test_rules_keep_the_same_texts_in_any_order():
    texts = next(read_texts(pa.array([r[1] for r in ROWS] + ["WORD!! " * 30, "plain words here " * 9])))
    kept = texts.word_bounds[1:] >= 0
    one = quality_rules.run_cascade(texts, kept, quality_rules.RULES)
    assert (one == quality_rules.run_cascade(texts, kept, quality_rules.RULES[::-1])).all()
    assert not one[-2]


def test_main_text_leaves_out_everything_around_the_article():
    page = ("<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><article><h1>Big"
            " &amp; small</h1><p>One<br>two <b>three</b><p>four</article><aside>More</aside>"
            "<div class='comments'><p>Nice article, thank you for all these many words</div>"
            "<footer>&copy; me</footer></body></html>")
    assert html_text.main_text(page) == "Big & small\nOne two three\nfour"
    assert html_text.main_text(None) == html_text.main_text("") == ""


def test_names_alone_do_not_drop_an_article():
    text = "A sentence of an article that has seven more words. " * 6
    for page in ("<main class='no-sidebar'><p>{}</p></main>", "<main class=sidebar><p>Hi</p>{}</main>",
                 "<div class='content has-sidebar'><p>{}</p></div>", "<div class=sidebar>{}</div>",
                 "<article class='post has-comments comments'><p>{}</p></article>",
                 "<div class='sidebar'><h1>Big</h1><article><p>{}</p></article></div>"):
        assert text.strip() in html_text.main_text(page.format(text)), page
    links = "<div class=sidebar><a href=x>" + text + "</a></div>"
    assert html_text.main_text(links) == ""


def test_named_regions_go_where_the_page_has_an_article():
    # Made-up pages: a long text without links beside the article, in regions of many names.
    other = "Somebody says something else here that has no links at all. " * 7
    for region in ("<div class=comments>{}</div>", "<div class='sidebar'>{}</div>",
                   "<div class='cookie-notice'>{}</div>", "<div class=ad>{}</div>",
                   "<div class='advert-box'>{}</div>", "<section id=comments>{}</section>",
                   "<section id=comments><article><p>{}</p></article></section>"):
        for page in ("<article><p>He left.</p></article>" + region,
                     "<article><p>He left.</p>" + region + "</article>",
                     "<div><p>" + "He left. " * 20 + "</p></div>" + region):
            text = html_text.main_text(page.format(other))
            assert "He left." in text and "Somebody" not in text, page


def test_short_paragraphs_are_kept_without_an_article_tag():
    long = "A sentence of an article that has seven more words. " * 6
    assert html_text.main_text(f"<p>He left.</p><p>{long}</p>") == f"He left.\n{long.strip()}"
    assert html_text.main_text("<p>He left.</p><p>She stayed on.</p><p>It rained.</p>") == (
        "He left.\nShe stayed on.\nIt rained.")


def test_word_ids_equal_the_tokenizers():
    encoder = WordEncoder(packing.default_tokenizer())
    texts = ["Hello, WORLD!!! it's 42.", "", "Été ÀÉ, naïve—dash ..", "a<|endoftext|>b <|ENDOFTEXT|>",
             "x y z ﬁ İ ß", "dogs' 'tis don't,"]
    want = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    for some in (texts, texts[::-1]):
        rows = next(read_texts(pa.array(some)))
        ids, bounds = encoder.encode(rows)
        got = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
        assert got == [w.ids for w in (want if some is texts else want[::-1])]


@pytest.mark.parametrize("group_pieces", [1, 1 << 20])
def test_packing_places_every_token_once(docs, group_pieces):
    rows = packing.pack_documents(docs, sequence_tokens=512, group_pieces=group_pieces).toPandas()
    assert len(rows[rows.start == 0]) == len(ROWS)
    assert rows.groupby("sequence_id")["length"].sum().max() <= 512
    rows = rows.sort_values(["sequence_id", "offset"])
    before = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
    assert (before == rows["offset"]).all()


def test_pipeline_packs_the_tokens_themselves(spark, docs):
    rows = corpus_pipeline.pack(spark, docs, "").collect()
    assert rows and all(len(r.ids) == r.length and zlib.crc32(np.array(r.ids, np.int32)) == r.ids_crc32
                        for r in rows)


def test_mix_meets_its_targets(docs):
    rows = source_mix.take_words(docs).toPandas()
    by_source = rows.groupby("source", dropna=False)
    assert (abs(by_source["taken"].sum() - by_source["target"].max()) <= 1).all()
    assert abs(by_source["target"].max().sum() - rows["size"].sum()) < 1e-6
    assert (rows["taken"] <= 3 * rows["size"]).all()
    assert source_mix.mix_documents(docs).columns == docs.columns


def test_mix_of_sources_without_words(spark):
    rows = [(1, "a b c", "x"), (2, "", "y"), (3, None, None), (4, "d " * 30, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in source_mix.take_words(docs).collect()}
    assert (found[2].taken, found[2].target, found[3].taken) == (0, 0, 0)
    # x may be repeated three times; what it can't take goes to z.
    assert (found[1].target, found[4].target) == (pytest.approx(33 / 4), pytest.approx(33 * 3 / 4))
    assert source_mix.mix_documents(docs).filter("doc_id in (2, 3)").count() == 0
    assert source_mix.take_words(docs.filter("doc_id = 2")).first().taken == 0


def test_empty_tables_give_empty_results(spark, empty):
    for operator in (exact_dedup.label_copies, near_dedup.label_near_copies, packing.pack_documents,
                     source_mix.take_words, passages.find_repeated_passages,
                     quality_rules.judge_documents, personal_data.report_personal_data):
        assert operator(empty).count() == 0
