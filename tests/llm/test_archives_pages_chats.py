"""WARC round trips, main text extraction, chat pairs, line quality and personal data.

All pages, chat turns, numbers and keys here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

from loanlake.llm import chat_preferences, html_extraction, line_quality, personal_data, web_archive

LOOK_ALIKE = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


@pytest.mark.parametrize("split", ["128m", "900"])
def test_archives_return_every_page_and_no_look_alike(spark, split):
    pages = [(1, "u", "x" * 1200), (2, "u", "x" * 1200), (3, None, None), (4, "a\r\nb", ""), (5, "u", "é" * 600),
             (6, "u", "é" * 600), (7, "u", LOOK_ALIKE), (8, "u", LOOK_ALIKE * 20), (9, "u", "a\r\n\r\n" + "WARC/1.0\r\n" * 3),
             (10, "u", LOOK_ALIKE * 20), (11, "u", "\r\n"), *((20 + i, "u", LOOK_ALIKE * (i % 4) + "z" * i) for i in range(40))]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        rows = web_archive.archive_and_read(
            spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = {int(r.record_id.split(":")[-1]): r for r in rows}
    assert len(rows) == len(got) == len(pages)
    for page_id, _, text in pages:
        data, row = (text or "").encode(), got[page_id]
        same = [p for p, _, t in pages if (t or "") == (text or "")]
        if len(data) >= 1000 and page_id != max(same):
            assert (row.type, row.refers_to, row.payload_bytes) == ("revisit", f"urn:page:{max(same)}", len(data))
        else:
            assert (row.type, row.content_bytes, row.content_sha1) == ("response", len(data), hashlib.sha1(data).hexdigest())
        assert row.digest == hashlib.sha1(data).hexdigest()


def _page(i: int) -> tuple[str, str]:
    rng = random.Random(i)
    words = [" ".join(rng.choice(["river", "stone", "walk", "green", "and", "late"]) for _ in range(rng.randint(3, 40))) for _ in range(6)]
    article = f"<h1>{words[0]}</h1><p>{words[1]} &amp; more<p>{words[2]}"
    return (f"<html><head><title>t</title><script>x('</p>')</script></head><body><nav><a href='/'>{words[3]}</a></nav>"
            f"<article>{article}</article><div class='sidebar'><p>{words[4]}</p></div><footer>{words[5]}</footer></body></html>",
            f"{words[0]} {words[1]} & more {words[2]}")


def test_labeller_finds_the_article_of_unseen_pages(spark):
    model = html_extraction.fit(*html_extraction.training_blocks([_page(i)[0] for i in range(150)]))
    fresh = [_page(i) for i in range(1000, 1100)]
    assert np.mean([got == text for got, (_, text) in zip(html_extraction.main_texts([p for p, _ in fresh], model), fresh)]) > 0.95
    rows = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", "<!-- cut"), (4, "u", fresh[0][0])],
                                 "page_id long, url string, html string")
    got = {r.page_id: r for r in html_extraction.extract(rows, model).collect()}
    assert [got[i].text for i in (1, 2, 3)] == ["", "", ""] and got[4].n_chars == len(got[4].text)


def test_preference_pairs_share_their_prompt(spark):
    schema = "pair_id long, turn int, role string, text string"
    common = [(1, 0, "user", "Hi"), (1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", None)]
    chosen = spark.createDataFrame([*common, (1, 3, "assistant", "Good"), (2, 0, "user", "A"), (3, 0, "user", "same"),
                                    (4, 0, "assistant", "only here")], schema)
    rejected = spark.createDataFrame([*common, (1, 3, "assistant", "Bad"), (1, 4, "user", "?"), (2, 0, "user", "B"),
                                      (3, 0, "user", "same")], schema)
    got = sorted((r.pair_id, r.part, r.turn, r.trained) for r in chat_preferences.format_preferences(chosen, rejected).collect())
    assert got == [(1, "chosen", 3, True), (1, "prompt", 0, False), (1, "prompt", 1, False), (1, "prompt", 2, False),
                   (1, "rejected", 3, True), (1, "rejected", 4, False), (2, "chosen", 0, False), (2, "rejected", 0, False),
                   (3, "prompt", 0, False), (4, "chosen", 0, True)]


def test_chain_marginals_match_enumeration():
    rng = np.random.default_rng(1)
    moves, counts = rng.normal(size=(2, 2)), np.array([3, 1, 4])
    scores = rng.normal(size=counts.sum())
    got, _ = line_quality.chain_marginals(scores, moves, counts)
    start = 0
    for count in counts:
        total, good = 0.0, np.zeros(count)
        for path in np.ndindex(*[2] * count):
            weight = np.exp(sum(scores[start + i] for i in range(count) if path[i]) + sum(moves[a, b] for a, b in zip(path, path[1:])))
            total, good = total + weight, good + weight * np.array(path)
        assert got[start:start + count] == pytest.approx(good / total)
        start += count


def test_line_quality_on_held_out_documents(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = line_quality.document_line_quality(spark, data)
    scored = rows.where("held_out").join(spark.read.parquet(f"{data}/labels.parquet"), "doc_id").collect()
    good, bad = ([r.score for r in scored if r.quality == label] for label in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.97


def test_strict_spans_match_the_plain_patterns():
    def plain(text):
        def digits(m):
            return re.sub("[^0-9]", "", m[0])
        return sorted(
            [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
            + [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
               if all(int(p) <= 255 for p in m[0].split("."))]
            + [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
               if 14 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m))]
            + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15])
    rng = random.Random(1)
    pieces = ["1", "23", "456", "@", ".", ".", "a", "b-", "+", "+1", " ", "(", ")", "-", "4111111111111111", "99", "_", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 14)))
        assert sorted(personal_data.base_spans(text)) == plain(text), text


def test_model_adds_spans_and_masks_them(spark):
    rows = [(1, 'call (212) 555-0143 or mail jo.doe@example.com, token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"'), (2, None), (3, ""),
            (4, "version 3.0 of the 2024 table has 12 rows")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(documents).collect()}
    assert [s.split(":")[0] for s in found[1].spans.split(",")] == ["local_phone", "email", "secret"] and found[1].n_email == 1
    assert [found[i].spans for i in (2, 3, 4)] == ["", "", ""]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(documents).collect()}
    assert masked[1] == 'call <LOCAL_PHONE> or mail <EMAIL>, token = "<SECRET>"'
    assert [masked[i] for i in (2, 3, 4)] == [rows[i - 1][1] for i in (2, 3, 4)]


def test_secrets_are_masked_whole_under_any_name(spark):
    # All keys and passwords here are made up for the test.
    rng = random.Random(5)
    long, key = ("".join(rng.choice("abcdefghjkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789") for _ in range(n)) for n in (403, 36))
    rows = [(1, f"token = {long} and on", "token = <SECRET> and on"),
            (2, "DB_PASSWORD=kT7-vq9!Lm2x next", "DB_PASSWORD=<SECRET> next"),
            (3, f"aws_secret_access_key = {key}/+x9 next", "aws_secret_access_key = <SECRET> next"),
            (4, f"we use ghp_{key} here", "we use <ACCESS_KEY> here"),
            (5, f"we use {key.upper() * 3} here", "we use <ACCESS_KEY> here"),
            (6, "see read_configuration_file_2 for it", "see read_configuration_file_2 for it"),
            (7, "the tokenizer: internationalisation", "the tokenizer: internationalisation")]
    documents = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(documents).collect()}
    assert masked == {doc_id: text for doc_id, _, text in rows}


@pytest.mark.parametrize("markup", ["main", "div class='content'"])
def test_articles_are_found_when_no_page_marks_them(spark, markup):
    pages = [(i, "u", _page(i)[0].replace("</article>", f"</{markup.split()[0]}>").replace("<article>", f"<{markup}>"))
             for i in range(40)]
    got = {r.page_id: r.text for r in html_extraction.extract(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert np.mean([got[i] == _page(i)[1] for i in range(40)]) > 0.9


@pytest.mark.parametrize("page", [
    "<html><head><title>t</title><meta name='a'><body><p>first</p><header>top</header><p>last</p></body></html>",
    "<head><title>t</title><p>first</p><header>top</header><p>last</p>",
    "<head><style>p {}</style></head><p>first<object>x</objective>y</object></p><header>top</header><p>last</p>"])
def test_unseen_elements_end_at_their_own_end_tag(page):
    blocks = html_extraction.Blocks()
    html_extraction.add_page(page, blocks)
    assert blocks.text == ["first", "top", "last"]
    assert not any("head" in path for path in blocks.path)


def _cluttered_page(i: int) -> tuple[str, str]:
    """A page whose article element also holds an advert, links for sharing and readers' comments."""
    page, text = _page(i)
    rng = random.Random(-i)

    def say(least, most):
        return " ".join(rng.choice(["river", "stone", "walk", "green", "and", "late"]) for _ in range(rng.randint(least, most)))

    advert = f"<div class='advert'><p>{say(3, 20)}</p></div>"
    share = f"<ul class='share'><li><a href='#'>{say(1, 2)}</a></li><li><a href='#'>{say(1, 2)}</a></li></ul>"
    comments = f"<section class='comments'><h2>{say(1, 3)}</h2><p>{say(3, 40)}</p><p>{say(3, 40)}</p></section>"
    return page.replace("<p>", f"{advert}<p>", 1).replace("</article>", f"</p>{share}{comments}</article>"), text


def test_furniture_inside_the_article_is_left_out(spark):
    model = html_extraction.fit(*html_extraction.training_blocks([_cluttered_page(i)[0] for i in range(150)]))
    fresh = [_cluttered_page(i) for i in range(1000, 1100)]
    got = html_extraction.main_texts([p for p, _ in fresh], model)
    assert np.mean([a == text for a, (_, text) in zip(got, fresh)]) > 0.95


def test_quotes_in_unquoted_values_are_ordinary_characters():
    blocks = html_extraction.Blocks()
    html_extraction.add_page("<p title=it's>one</p><p>two</p><p class=\"a>b\" id='c>d'>three</p><p data-x = \"e>f\">it's four</p>", blocks)
    assert blocks.text == ["one", "two", "three", "it's four"]


def test_no_record_is_lost_when_the_split_size_changes_between_scans(spark, monkeypatch):
    pages = [(i, "u", LOOK_ALIKE * (i % 5) + "z" * i) for i in range(200)]
    before, completed = spark.conf.get("spark.sql.files.maxPartitionBytes"), web_archive._completed

    def changed(*frames):
        spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
        return completed(*frames)

    monkeypatch.setattr(web_archive, "_completed", changed)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = web_archive.archive_and_read(
            spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((int(r.record_id.split(":")[-1]), r.content_sha1) for r in rows) == [
        (i, hashlib.sha1(text.encode()).hexdigest()) for i, _, text in pages]
