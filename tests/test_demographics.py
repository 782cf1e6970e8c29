"""State roll-up golden rows in both modes, and the race shares."""

from __future__ import annotations

import pytest

from loanlake.operators import demographics as demo

COLUMNS = ("city string, state string, state_code string, median_age double, average_household_size double, "
           "male_population bigint, female_population bigint, number_of_veterans bigint, foreign_born bigint, "
           "race string, count bigint")

# Made-up city records: five races, two equal counts, namesake cities, absent races,
# missing measures and a record without a state.
RECORDS = [
    ("Alpha", "Aland", "AA", 30.0, 2.0, 100, 110, 10, 20, "American Native", 5),
    ("Alpha", "Aland", "AA", 30.0, 2.0, 100, 110, 10, 20, "Asian", 15),
    ("Alpha", "Aland", "AA", 30.0, 2.0, 100, 110, 10, 20, "Black", 40),
    ("Alpha", "Aland", "AA", 30.0, 2.0, 100, 110, 10, 20, "Hispanic", 40),
    ("Alpha", "Aland", "AA", 30.0, 2.0, 100, 110, 10, 20, "White", 110),
    ("Twin", "Aland", "AA", 40.0, 3.0, 50, 60, 4, 6, "White", 100),
    ("Twin", "Bland", "BB", 50.0, None, 20, 30, None, 3, "White", 51),
    ("Lost", None, None, 20.0, 1.0, 1, 1, 1, 1, "Asian", 2),
]

LITERAL = [
    ("AA", "Aland", 32.0, 2.2, 270, 86, 44, 450, 500, 20.0, 60.0, 160.0, 160.0, 515.5),
    ("BB", "Bland", 50.0, None, 51, 3, 0, 20, 30, 0.0, 0.0, 0.0, 0.0, 75.5),
]
CORRECTED = [
    ("AA", "Aland", 35.0, 2.5, 310, 26, 14, 150, 170, 5, 15, 40, 40, 210),
    ("BB", "Bland", 50.0, None, 51, 3, 0, 20, 30, 0, 0, 0, 0, 51),
]


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.fixture
def flat(spark):
    return spark.createDataFrame(RECORDS, COLUMNS)


def test_literal_mode(flat):
    out = demo.state_demographics_literal(flat)
    assert out.columns == demo.OUTPUT_ORDER
    assert _rows(out) == LITERAL


def test_corrected_mode(flat):
    out = demo.state_demographics(flat)
    assert _rows(out) == CORRECTED
    assert [f.dataType.simpleString() for f in out.schema.fields][4:] == ["bigint"] * 10


def test_exact_repeats_change_nothing(flat):
    doubled = flat.unionByName(flat)
    assert _rows(demo.state_demographics(doubled)) == CORRECTED


def test_race_shares(flat):
    shares = {(r["state_code"], r["race"]): (r["population"], r["share"])
              for r in demo.race_shares(demo.state_demographics(flat)).collect()}
    assert shares[("AA", "White")] == (210, 210 / 310)
    assert shares[("BB", "Asian")] == (0, 0.0)
    assert len(shares) == 10
