"""Fill-in-the-middle texts against a plain-Python version, on rows made for the tests."""

from __future__ import annotations

import hashlib
import random

from loanlake.llm import fill_in_middle as fim


def _expected(doc_id, text):
    text = text or ""
    digits = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digits[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    low, high = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h[3] % 100 < 20:
        return len(text), "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_and_forms_match_plain_python(spark):
    rng = random.Random(4)
    letters = ["a", "é", "漢", "🙂", " ", "\n", "<", "P>", "\x00"]
    texts = [None, "", "a", "🙂", "é", "with <P> inside", "<", "<S", "S>", "漢" * 5_000, "long text " * 60_000 + "é"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 40))) for _ in range(600)]
    rows = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n int, form string")
    made = fim.fill_in_middle(rows.repartition(3))
    got = made.withColumn("back", fim.restored(made.output, made.form)).collect()
    assert len(got) == len(texts)
    for row in got:
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == _expected(row.doc_id, texts[row.doc_id])
        assert row.back == (texts[row.doc_id] or "")
    assert {row.form for row in got} == {"plain", "psm", "spm"}


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert fim.fill_in_middle(spark.createDataFrame([], schema)).collect() == []
    got = fim.fill_in_middle(spark.createDataFrame([(7, "same text"), (7, "same text"), (None, "no id"), (None, None)], schema)).collect()
    assert len(got) == 4
    assert sorted(r.n for r in got) == [0, 5, 9, 9]
