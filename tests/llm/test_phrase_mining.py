"""Collocations against a plain-Python count of every phrase, on rows made for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from loanlake.llm import phrase_mining


def _expected(rows, min_count, per_language):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        ranked = []
        for phrase, a in candidates.items():
            if any(len(q) > len(phrase) and 100 * b >= 50 * a and any(q[i:i + len(phrase)] == phrase for i in range(len(q)))
                   for q, b in candidates.items()):
                continue
            score, k = min((10**6 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        out += [(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
                for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:per_language], 1)]
    return sorted(out)


def _texts():
    rng = random.Random(5)
    words = ["new", "York", "NEW", "city", "é", "É", "漢字", "the", "of", "a", "-", "x" * 300] + [f"w{i}" for i in range(25)]
    passage = " ".join(rng.choice(words) for _ in range(300))
    rows = [(None, None), ("en", ""), ("en", " \t "), ("en", ".,;"), ("de", "same " * 3000), (None, "new york. " * 30), ("und", "new york")]
    for _ in range(150):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", " ! ", "\x0b"])
                       for _ in range(rng.randint(1, 120)))
        rows.append((rng.choice(["en", "en", "de", None]), text + passage if rng.random() < 0.3 else text))
    return rows


@pytest.mark.parametrize("mark_bits", [64, 1 << 20])
def test_phrases_match_a_plain_count(spark, mark_bits):
    rows = _texts()
    table = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, times int").repartition(3)
    got = phrase_mining.collocations(table, min_count=10, per_language=200, mark_bits=mark_bits).collect()
    expected = _expected(rows, 10, 200)
    assert len(expected) > 200
    assert sorted(tuple(r) for r in got) == expected


def test_table_without_words(spark):
    assert phrase_mining.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_passages_in_many_texts_are_stored_once(spark):
    rng = random.Random(6)
    passage = " ".join(f"w{rng.randrange(5000)}" for _ in range(20_000))
    rows = [("en", f"text {i} begins here {passage}") for i in range(30)]
    chunks = phrase_mining.chunk_dictionary(spark.createDataFrame(rows, "lang string, text string"))
    assert chunks.count() < 20_000 / 64 * 1.5 + 60
