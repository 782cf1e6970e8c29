"""Near-duplicate groups and repeated bytes against brute force on rows made for the tests."""

from __future__ import annotations

import random
import re

import pytest

import corpus_pipeline
from loanlake.llm import near_duplicates, repeated_bytes
from loanlake.llm.components import connected_components


def _documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def _near_copies():
    rng = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    base = [rng.choice(words) for _ in range(150)]
    texts = [None, "", "one two", "ONE two", "one two three", " ".join(base), " ".join(base).upper()]
    for edits in range(1, 7):
        for _ in range(12):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts + [" ".join(rng.choice(words) for _ in range(60)) for _ in range(20)]


@pytest.mark.parametrize("percent, paired", [(85, 32), (80, 32), (85, 1), (80, 1)])
def test_groups_match_all_pairs(spark, monkeypatch, percent, paired):
    monkeypatch.setattr(near_duplicates, "PAIRED_MEMBERS", paired)
    texts = _near_copies()
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = near_duplicates.near_duplicates(_documents(spark, texts), percent).collect()
    assert len(got) == len(texts)
    for row in got:
        assert (row.n_shingles, row.component_id, row.kept) == (
            len(sets[row.doc_id]), group[row.doc_id], group[row.doc_id] == row.doc_id)


def _from_one_template(count):
    """Texts that share 85 percent of their words, and so 74 percent of all shingles; each tenth has a near copy."""
    rng = random.Random(count)
    template = [f"t{i}" for i in range(3400)]
    texts = []
    for k in range(count):
        own = [f"own{k}-{i}" for i in range(600)]
        texts.append(" ".join(template + own))
        if k % 10 == 0:
            own[rng.randrange(600)] = "changed"
            texts.append(" ".join(template + own))
    return texts


def test_texts_from_one_template_are_not_all_compared(spark, monkeypatch):
    compared = []
    verified = near_duplicates._verified

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return verified(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_verified", counted)
    totals = []
    for count in (100, 200):
        compared.clear()
        texts = _from_one_template(count)
        got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(_documents(spark, texts)).collect()}
        assert got == {i: i - 1 if "changed" in text else i for i, text in enumerate(texts)}
        totals.append(sum(compared))
    assert totals[1] < 2.5 * totals[0], totals


def test_training_set_has_one_of_two_texts_that_share_80_percent(spark):
    words = [f"w{i}" for i in range(150)]
    # 146 shingles each; three changed words leave 131 in common, 81 percent of all 161.
    copy = [f"other{i}" if i in (20, 70, 120) else word for i, word in enumerate(words)]
    # One word more, and 126 of 166 are 76 percent.
    further = [f"new{i}" if i in (10, 50, 90, 130) else word for i, word in enumerate(words)]
    documents = _documents(spark, [" ".join(text) for text in (words, copy, further)])
    assert sorted(r.doc_id for r in corpus_pipeline.without_near_duplicates(spark, documents, "").collect()) == [0, 2]


def test_components_of_a_long_chain(spark):
    order = random.Random(1).sample(range(60), 60)
    links = spark.createDataFrame([*zip(order, order[1:]), (100, 101), (101, 100), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(60), 0), 100: 100, 101: 100}


def test_repeated_bytes_match_a_search_of_every_string(spark):
    rng = random.Random(3)
    base = "".join(rng.choice("abcd ") for _ in range(2000))
    texts = [None, "", "a" * 99, "a" * 100, "a" * 101, "a" * 500, "abcde" * 80, "xy" * 60 + "abcde" * 30]
    for _ in range(80):
        parts = []
        for _ in range(rng.randint(1, 4)):
            at = rng.randint(0, 1900)
            parts += [rng.choice(["Z", "q" * rng.randint(1, 130), "é" * rng.randint(1, 70)]), base[at:at + rng.randint(40, 400)]]
        texts.append("".join(parts))
    got = {r.doc_id: r for r in repeated_bytes.remove_repeated_bytes(_documents(spark, texts)).collect()}
    seen = set()
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                covered[i:i + 100] = b"\x01" * 100
            seen.add(data[i:i + 100])
        row = got[doc_id]
        assert bytes(row.kept) == bytes(c for c, gone in zip(data, covered) if not gone)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), sum(covered), len(re.findall(b"\x01+", bytes(covered))))


def test_long_texts_are_sampled_alike_in_pieces(monkeypatch):
    text = "".join(random.Random(4).choice("abcdefgh ") for _ in range(9000)).encode()
    whole = repeated_bytes.sample(text)
    monkeypatch.setattr(repeated_bytes, "_PIECE", 1 << 11)
    pieces = repeated_bytes.sample(text)
    assert set(whole[0]) == set(pieces[0]) and whole[3].sum() == pieces[3].sum() == len(text) - 99


def test_empty_tables(spark):
    nothing = _documents(spark, ["x"]).limit(0)
    assert near_duplicates.near_duplicates(nothing).count() == 0
    assert repeated_bytes.remove_repeated_bytes(nothing).count() == 0


def _odd_ids(spark):
    """Made-up rows: one document three times, one id with two texts, a copy under another id, and rows without id."""
    text, other = (" ".join(f"{c}{i}" for i in range(60)) for c in "xy")
    rows = [(5, text), (5, text), (5, text), (7, "zz"), (7, "short text"), (9, text), (None, other), (None, other), (None, None)]
    return text, other, spark.createDataFrame([(i, t, "made up", 1) for i, t in rows],
                                              "doc_id long, text string, _kept string, id int")


def test_groups_of_repeated_and_missing_ids(spark):
    _, _, documents = _odd_ids(spark)
    got = sorted((tuple(r) for r in near_duplicates.near_duplicates(documents).collect()), key=str)
    assert got == sorted([(5, 56, 5, True), (7, 1, 7, True), (9, 56, 5, False), (None, 56, None, True), (None, 56, None, True),
                          (None, 0, None, True)], key=str)


def test_one_copy_of_a_repeated_document_keeps_its_bytes(spark):
    text, other, documents = _odd_ids(spark)
    got = [(r.doc_id, bytes(r.kept).decode(), r.n_spans) for r in repeated_bytes.remove_repeated_bytes(documents).collect()]
    assert sorted(got, key=str) == sorted([(5, text, 0), (7, "short text", 0), (9, "", 1), (None, other, 0), (None, other, 0),
                                           (None, "", 0)], key=str)


def test_filtering_stages_keep_columns_and_documents_without_id(spark, work_dir):
    text, other, documents = _odd_ids(spark)
    kept = corpus_pipeline.without_near_duplicates(spark, documents, "")
    assert kept.columns == documents.columns
    assert sorted((r.doc_id, r.text) for r in kept.where("doc_id is not null").collect()) == [(5, text), (7, "short text")]
    assert kept.where("doc_id is null").count() == 3
    spark.createDataFrame([("b1", text)], "item_id string, text string").write.parquet(f"{work_dir}/benchmark.parquet")
    clean = corpus_pipeline.without_benchmarks(spark, documents, work_dir)
    assert clean.columns == documents.columns
    assert sorted(r.text for r in clean.where("doc_id is not null").collect()) == ["short text", "zz"]
    assert clean.where("doc_id is null").count() == 3
