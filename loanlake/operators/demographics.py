"""State roll-up of city demographics records.

Two modes:

* ``state_demographics`` (corrected): a city is (state_code, state, city);
  city-level values count once per distinct combination, race cells are per
  city, and ``pop_total`` is the sum of the race columns.
* ``state_demographics_literal``: the literal rules, kept to reproduce
  figures made by them. Race cells are keyed by city name alone and the
  per-race ``count`` takes part in the de-duplication, so sums over-count;
  race sums stay fractional.

Both are aggregations with map-side partial aggregation; the two per-state
results are joined on the state key, a table of one row per state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Race labels of the records and the state column each one fills, in output order.
RACE_COLUMNS = [
    ("American Native", "pop_american_natives"),
    ("Asian", "pop_asian"),
    ("Black", "pop_black"),
    ("Hispanic", "pop_hispanic"),
    ("White", "pop_white"),
]

# City-level fields of a record, renamed as the state table names them.
CITY_FIELDS = [
    ("median_age", "median_age"),
    ("average_household_size", "avg_house_size"),
    ("male_population", "pop_male"),
    ("female_population", "pop_female"),
    ("number_of_veterans", "no_vetagans"),
    ("foreign_born", "foreign_born"),
]

STATE_KEY = ["state_code", "state_name"]
OUTPUT_ORDER = ["state_code", "state_name", "median_age", "avg_house_size", "pop_total", "foreign_born",
                "no_vetagans", "pop_male", "pop_female"] + [c for _, c in RACE_COLUMNS]


def _race_cells(records: DataFrame, key: list[str]) -> DataFrame:
    """Per city key: the mean ``count`` of each race (NULL where the race is absent)."""
    return records.groupBy(*key).agg(*[
        F.avg(F.when(F.col("race") == label, F.col("count"))).alias(col) for label, col in RACE_COLUMNS])


def state_demographics(flat: DataFrame) -> DataFrame:
    """Corrected roll-up: one row per (state_code, state_name)."""
    records = flat.where(F.col("state_code").isNotNull() & F.col("state").isNotNull()) \
        .withColumnRenamed("state", "state_name")
    city_key = ["state_code", "state_name", "city"]

    city_rows = records.select(*city_key, *[F.col(src).alias(dst) for src, dst in CITY_FIELDS]).distinct()
    city_part = city_rows.groupBy(*STATE_KEY).agg(
        F.avg("median_age").alias("median_age"),
        F.avg("avg_house_size").alias("avg_house_size"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("pop_male", "pop_female", "no_vetagans", "foreign_born")])

    cells = _race_cells(records.where(F.col("race").isNotNull()), city_key)
    race_part = cells.groupBy(*STATE_KEY).agg(*[
        F.round(F.coalesce(F.sum(c), F.lit(0.0)), 0).cast("bigint").alias(c) for _, c in RACE_COLUMNS])

    joined = city_part.join(race_part, STATE_KEY, "left").fillna(0, subset=[c for _, c in RACE_COLUMNS])
    pop_total = sum((F.col(c) for _, c in RACE_COLUMNS[1:]), F.col(RACE_COLUMNS[0][1]))
    return joined.withColumn("pop_total", pop_total.cast("bigint")).select(*OUTPUT_ORDER)


def state_demographics_literal(flat: DataFrame) -> DataFrame:
    """The literal roll-up, over-counting included: one row per (state_code, state_name)."""
    cells = _race_cells(
        flat.where(F.col("city").isNotNull() & F.col("race").isNotNull() & F.col("count").isNotNull()),
        ["city"])
    city_rows = flat.select(
        "city", F.col("state").alias("state_name"), "state_code", "median_age", "male_population",
        "female_population", "count", "number_of_veterans", "foreign_born", "average_household_size",
    ).distinct()
    rows = city_rows.join(cells, "city", "left").where(
        F.col("state_code").isNotNull() & F.col("state_name").isNotNull())

    def total(c, cast="bigint", zero=0):
        return F.coalesce(F.sum(c), F.lit(zero)).cast(cast)

    return rows.groupBy(*STATE_KEY).agg(
        F.avg("median_age").alias("median_age"),
        F.avg("average_household_size").alias("avg_house_size"),
        total("count").alias("pop_total"),
        total("foreign_born").alias("foreign_born"),
        total("number_of_veterans").alias("no_vetagans"),
        total("male_population").alias("pop_male"),
        total("female_population").alias("pop_female"),
        *[total(c, "double", 0.0).alias(c) for _, c in RACE_COLUMNS],
    ).select(*OUTPUT_ORDER)


def race_shares(states: DataFrame) -> DataFrame:
    """Unpivot the five race columns: population and share of ``pop_total`` per race."""
    stack = ", ".join(f"'{label}', `{col}`" for label, col in RACE_COLUMNS)
    long = states.selectExpr("state_code", "state_name", "pop_total",
                             f"stack({len(RACE_COLUMNS)}, {stack}) AS (race, population)")
    return long.select(
        "state_code", "state_name", "race", F.col("population").cast("bigint").alias("population"),
        F.when(F.col("pop_total") != 0, F.col("population") / F.col("pop_total")).alias("share"))


# --- the same roll-ups as DuckDB SQL over ``city_demo`` (reference queries) ------

def _race_avgs(prefix: str = "") -> str:
    return ", ".join(f"avg(CASE WHEN {prefix}race = '{label}' THEN {prefix}\"count\" END) AS {col}"
                     for label, col in RACE_COLUMNS)


STATE_DEMOGRAPHICS_CTE = f"""
r AS (SELECT fields.* FROM city_demo WHERE fields.state_code IS NOT NULL AND fields.state IS NOT NULL),
c AS (SELECT DISTINCT state_code, state AS state_name, city, median_age, average_household_size AS avg_house_size,
             male_population AS pop_male, female_population AS pop_female, number_of_veterans AS no_vetagans,
             foreign_born FROM r),
cp AS (SELECT state_code, state_name, avg(median_age) AS median_age, avg(avg_house_size) AS avg_house_size,
              CAST(coalesce(sum(pop_male), 0) AS BIGINT) AS pop_male, CAST(coalesce(sum(pop_female), 0) AS BIGINT) AS pop_female,
              CAST(coalesce(sum(no_vetagans), 0) AS BIGINT) AS no_vetagans,
              CAST(coalesce(sum(foreign_born), 0) AS BIGINT) AS foreign_born FROM c GROUP BY ALL),
cells AS (SELECT state_code, state AS state_name, city, {_race_avgs()} FROM r WHERE race IS NOT NULL GROUP BY ALL),
rp AS (SELECT state_code, state_name,
              {', '.join(f'CAST(round(coalesce(sum({col}), 0)) AS BIGINT) AS {col}' for _, col in RACE_COLUMNS)}
       FROM cells GROUP BY ALL),
sd AS (SELECT cp.state_code, cp.state_name, median_age, avg_house_size,
              {' + '.join(f'coalesce(rp.{col}, 0)' for _, col in RACE_COLUMNS)} AS pop_total,
              foreign_born, no_vetagans, pop_male, pop_female,
              {', '.join(f'coalesce(rp.{col}, 0) AS {col}' for _, col in RACE_COLUMNS)}
       FROM cp LEFT JOIN rp ON cp.state_code = rp.state_code AND cp.state_name = rp.state_name)"""

STATE_DEMOGRAPHICS_SQL = f"WITH {STATE_DEMOGRAPHICS_CTE}\nSELECT * FROM sd"

STATE_DEMOGRAPHICS_LITERAL_SQL = f"""
WITH f AS (SELECT fields.* FROM city_demo),
cells AS (SELECT city, {_race_avgs()} FROM f
          WHERE city IS NOT NULL AND race IS NOT NULL AND "count" IS NOT NULL GROUP BY city),
cr AS (SELECT DISTINCT city, state, state_code, median_age, male_population, female_population, "count",
              number_of_veterans, foreign_born, average_household_size FROM f),
j AS (SELECT cr.*, {', '.join(f'cells.{col}' for _, col in RACE_COLUMNS)} FROM cr LEFT JOIN cells ON cr.city = cells.city
      WHERE state_code IS NOT NULL AND state IS NOT NULL)
SELECT state_code, state AS state_name, avg(median_age) AS median_age, avg(average_household_size) AS avg_house_size,
       CAST(coalesce(sum("count"), 0) AS BIGINT) AS pop_total, CAST(coalesce(sum(foreign_born), 0) AS BIGINT) AS foreign_born,
       CAST(coalesce(sum(number_of_veterans), 0) AS BIGINT) AS no_vetagans,
       CAST(coalesce(sum(male_population), 0) AS BIGINT) AS pop_male,
       CAST(coalesce(sum(female_population), 0) AS BIGINT) AS pop_female,
       {', '.join(f'CAST(coalesce(sum({col}), 0) AS DOUBLE) AS {col}' for _, col in RACE_COLUMNS)}
FROM j GROUP BY state_code, state
"""

RACE_SHARE_BY_STATE_SQL = f"""
WITH {STATE_DEMOGRAPHICS_CTE}
{' UNION ALL '.join(f"SELECT state_code, state_name, '{label}' AS race, {col} AS population, "
                    f"CASE WHEN pop_total <> 0 THEN {col} / pop_total END AS share FROM sd"
                    for label, col in RACE_COLUMNS)}
"""
