"""Groups of documents with mostly equal shingles against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from loanlake.llm import shingle_join


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def _groups(texts, percent):
    sets, group = [_set(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def _texts():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)] + ["É", "é", "漢字"]

    def some(n):
        return [rng.choice(words) for _ in range(n)]

    texts = [None, "", " \n ", "one", "ONE", "one two", "one\ttwo", "one two three", "É é", "é é", "a " * 500, "a " * 7, "x" * 5000]
    for size in (9, 11, 12, 13, 16, 25, 60, 150, 400, 900):
        base = some(size)
        for copy in range(12):
            edited = list(base)
            for _ in range(rng.randint(0, max(1, size // 25))):
                place = rng.randrange(len(edited))
                edited[place:place + rng.randint(0, 1)] = some(rng.randint(0, 2))
            # Each copy goes on from the last one at times, so that links form chains.
            base = edited if copy % 3 == 2 else base
            texts.append(rng.choice([" ", "\n", "  "]).join(edited))
    template = some(300)
    texts += [" ".join(template + some(rng.randint(5, 40))) for _ in range(25)]
    return texts + [" ".join(some(50)) for _ in range(20)]


@pytest.mark.parametrize("percent", [90, 70])
def test_groups_match_all_pairs(spark, percent):
    texts = _texts()
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, id int").repartition(4)
    got = shingle_join.similar_documents(table, percent).collect()
    expected = _groups(texts, percent)
    assert len({g for _, _, g in expected}) < len(texts) - 60
    assert sorted(tuple(r) for r in got) == expected


def test_repeated_rows_and_missing_ids(spark):
    long = " ".join(f"w{i}" for i in range(100))
    near = long.replace("w50 ", "other ")
    schema = "doc_id long, text string"
    rows = [(5, long), (5, long), (3, near), (3, near), (3, near), (None, long), (None, "no id"), (None, None), (9, "a b"), (9, near)]
    got = shingle_join.similar_documents(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == len(rows)
    assert [r.component_id for r in got if r.doc_id in (3, 5)] == [3] * 5
    assert sorted(((r.n_shingles, r.component_id) for r in got if r.doc_id is None), key=str) == [(0, None), (1, None), (98, 3)]
    assert shingle_join.similar_documents(spark.createDataFrame([], schema)).collect() == []


def test_documents_on_one_template_form_no_pairs(spark):
    rng = random.Random(9)
    template = [f"t{rng.randrange(10**6)}" for _ in range(900)]
    rows = [(i, " ".join(template + [f"own{i}x{j}" for j in range(100)])) for i in range(120)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    sets = table.selectExpr("doc_id id", "text").mapInArrow(_with_fragments, "id long, n long, fragments array<array<long>>, segments array<long>")
    alone = {r.id: r.alone for r in shingle_join._alone(sets.selectExpr("id", "explode(flatten(fragments)) shingle")).collect()}
    assert alone == dict.fromkeys(range(120), 100)
    # Two such documents differ in 200 of 1098 shingles, so none can be linked, and none is compared.
    assert [r.component_id for r in shingle_join.similar_documents(table).sort("doc_id").collect()] == list(range(120))


def _with_fragments(batches):
    import pyarrow as pa
    segments = shingle_join.Segments(90)
    for batch in batches:
        values, bounds = shingle_join.shingle_sets(batch.column("text"))
        wanted = pa.array(shingle_join._sums(shingle_join.mix(values), bounds).view("int64"))
        yield from shingle_join._fragments(iter([batch.append_column("wanted", wanted)]), segments)
