"""Quality rules, source mixing and decontamination against brute force on small rows made for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loanlake.llm import decontamination, quality_rules, source_mixing

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
TEXTS = [
    None, "", " \n\t ", "word", PASSAGE, f"{PASSAGE} {PASSAGE}", "a b " * 40, "Line one\nLine one\n\nother\nLine one",
    "### $$$ | *** " * 9, "ÉTÉ été STRAßE " * 12, "x" * 5000, PASSAGE.upper() + ", " + PASSAGE.replace(" ", "-"),
    "plain words that say something new each time they are read by anyone at all in this quiet little town today"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "s" if i % 2 else None, 7) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int")


def test_measurements(documents):
    for row in quality_rules.ledger(documents).collect():
        text = TEXTS[row.doc_id] or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert bool(row.fail_bits & 1) == (len(words) < 20)


def test_ablation_counts_what_each_rule_removes_alone(documents):
    rows = quality_rules.ledger(documents)
    policy = quality_rules.FULL_POLICY
    bits = [r.fail_bits & policy.mask for r in rows.collect()]
    for r in quality_rules.ablation(rows, policy).collect():
        bit = 1 << quality_rules.BITS[r.rule]
        assert (r.failed, r.failed_alone) == (sum(b & bit > 0 for b in bits), sum(b == bit for b in bits))


def test_rules_on_an_empty_table(documents):
    assert quality_rules.ledger(documents.limit(0)).count() == 0
    assert source_mixing.mix(documents.limit(0)).count() == 0


@pytest.mark.parametrize("seats", [0, 1, 7, 100, 1003])
def test_apportionment_gives_seats_to_the_highest_quotients(spark, seats):
    votes = {"a": 53, "b": 24, "c": 23, "d": 1, "e": 0, "f": 24}
    parties = spark.createDataFrame([(1, p, float(v), seats) for p, v in votes.items()], "g int, p string, v double, s long")
    got = {r.p: r.quota for r in source_mixing.apportion(parties, ["g"], ["p"], "v", "s").collect()}
    expected = dict.fromkeys(votes, 0)
    for _ in range(seats):
        expected[min(votes, key=lambda p: (-votes[p] / (2 * expected[p] + 1), p))] += 1
    assert got == expected


def test_targets_share_by_weight_up_to_three_times_the_source(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, "d": 1, "e": 0}
    weights = {name: i % 3 + 1 for i, name in enumerate(sizes)}
    left, free, target = sum(sizes.values()), set(sizes), {}
    while free:
        over = {n for n in free if left * weights[n] / sum(weights[m] for m in free) > 3 * sizes[n]}
        if not over:
            target.update({n: left * weights[n] / sum(weights[m] for m in free) for n in free})
            break
        target.update({n: 3.0 * sizes[n] for n in over})
        free, left = free - over, left - sum(3 * sizes[n] for n in over)
    rows = spark.createDataFrame([(n, s, weights[n]) for n, s in sizes.items()], "source string, source_size long, weight int")
    got = {r.source: r.target for r in source_mixing.source_targets(rows).collect()}
    assert got == pytest.approx(target)


def test_mixture_meets_targets_and_repeats_nothing_too_often(spark):
    rng = random.Random(5)
    rows = [(i, " ".join("w" * rng.randint(0, 400)), rng.choice(["a", "b", None])) for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = (source_mixing.mix(d, shard_words=5000).collect() for d in (documents, documents.repartition(7)))
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)
    assert all(0 <= r.taken <= 3 * r.size for r in first)
    for source in ("a", "b", None):
        own = [r for r in first if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=source_mixing.BLOCK_WORDS)


def test_benchmark_overlap(spark, documents):
    items = [(1, PASSAGE), (1, PASSAGE), (2, "quiet little town"), (3, None), (4, " ... "), (10, PASSAGE + " and more words"),
             (5, "never seen anywhere")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    passages = {}
    for item, text in items:
        w = words(text)
        size = min(13, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            passages.setdefault(tuple(w[i:i + size]), set()).add(str(item))
    for row in decontamination.contamination(documents, benchmark).collect():
        w, hit, found = words(TEXTS[row.doc_id]), set(), set()
        for passage, names in passages.items():
            for i in range(len(w) - len(passage) + 1):
                if tuple(w[i:i + len(passage)]) == passage:
                    hit |= set(range(i, i + len(passage)))
                    found |= names
        assert (row.n_words, row.n_hit, row.items) == (len(w), len(hit), sorted(found)), row.doc_id
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))


def test_rules_run_without_python(documents):
    for frame in (quality_rules.ledger(documents), source_mixing.mix(documents)):
        assert "Python" not in frame._jdf.queryExecution().executedPlan().toString()
    assert documents.where(F.col("text").isNull()).count() == 1


def test_mixture_holds_the_words_it_takes(spark):
    rng = random.Random(8)
    texts = [None, " ", *("".join(f"w{i}-{k}" + rng.choice([" ", "\n", " \t "]) for k in range(rng.randint(1, 60))) for i in range(60))]
    rows = [(i, text, "abc"[i * i % 3]) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    counts = {r.doc_id: r for r in source_mixing.mix(documents).collect() if r.taken}
    got = {r.doc_id: r for r in corpus_pipeline.mixture(spark, documents, "").collect()}
    assert got.keys() == counts.keys() and any(0 < r.part_to < r.size for r in got.values())
    for doc_id, row in got.items():
        words = texts[doc_id].split()
        assert row.text.split() == words * row.copies + words[row.part_from:row.part_to] and row.taken == counts[doc_id].taken
        assert row.text.startswith(texts[doc_id].strip()) or not row.copies
