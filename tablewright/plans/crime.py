"""Police incident reports: constraint checks and a typed, constrained load.

Rules of the incidents table: the incident number is a key, the weekday
comes from a fixed domain, the description fits in 100 characters, the date
is a real 'yyyy-MM-dd' date and coordinates are decimals with at most 8
integer and 10 fraction digits.  Exact repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_iso_date
from ..operators.profiling import length_profile, string_columns
from ..sources.catalog import fresh_table_name, typed_table_load
from ..sources.tables import read_table

# The weekday domain, Monday first, spelled exactly.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
MAX_DESCRIPTION = 100
COORDINATE_TEXT = r"^[+-]?[0-9]{1,8}(\.[0-9]{1,10})?\z"
RULES = ["duplicate_key", "bad_weekday", "too_long", "bad_date", "bad_coordinate"]
TABLE_DDL = (
    "incident_number BIGINT, offense_code INT, description VARCHAR(100), occurred_on DATE, "
    "day_of_the_week STRING, lat DECIMAL(18,10), long DECIMAL(18,10)"
)


def _bad_coordinate(c: Column) -> Column:
    return c.isNotNull() & ~c.rlike(COORDINATE_TEXT)


def checked_rows(incidents: DataFrame) -> DataFrame:
    """Distinct rows with one boolean per rule.

    The duplicate-key test counts distinct rows per incident number with a
    grouped aggregate joined back on the key; AQE splits the join if one
    number is on very many rows.
    """
    rows = incidents.distinct()
    per_key = rows.groupBy("incident_number").agg(F.count(F.lit(1)).alias("_copies"))
    return rows.join(per_key, "incident_number").select(
        *incidents.columns,
        (F.col("_copies") > 1).alias("duplicate_key"),
        (~F.coalesce(F.col("day_of_the_week").isin(WEEKDAYS), F.lit(False))).alias("bad_weekday"),
        F.coalesce(F.length("description") > MAX_DESCRIPTION, F.lit(False)).alias("too_long"),
        parse_iso_date(F.col("occurred_on")).isNull().alias("bad_date"),
        (_bad_coordinate(F.col("lat")) | _bad_coordinate(F.col("long"))).alias("bad_coordinate"),
    )


def _any_rule() -> Column:
    out = F.lit(False)
    for r in RULES:
        out = out | F.col(r)
    return out


def typed_incidents(checked: DataFrame) -> DataFrame:
    """Rows breaking no rule, typed for the table."""
    return checked.where(~_any_rule()).select(
        "incident_number", "offense_code", "description",
        parse_iso_date(F.col("occurred_on")).alias("occurred_on"), "day_of_the_week",
        F.col("lat").cast("decimal(18,10)").alias("lat"), F.col("long").cast("decimal(18,10)").alias("long"),
    )


def quarantined_incidents(checked: DataFrame) -> DataFrame:
    return checked.where(_any_rule())


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crime_incidents")


def crime_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed incidents table and return it as stored: each incident number at most once."""
    table, _ = load_incidents_table(spark, data_dir)
    return spark.table(table)


def crime_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct incident rows set aside, with the rules each one breaks."""
    checked = checked_rows(incidents(spark, data_dir))
    broken = F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in RULES]), lambda x: x.isNotNull())
    return quarantined_incidents(checked).select(*incidents(spark, data_dir).columns, broken.alias("rules"))


def load_incidents_table(spark: SparkSession, data_dir: str, strict: bool = False) -> tuple[str, int]:
    """Create a fresh typed incidents table, check, load and read back its row count.

    Rows breaking a rule go to a second table, named like the first with
    ``_quarantine`` behind it; with ``strict`` any such row fails the load and
    nothing is written.
    """
    checked = checked_rows(incidents(spark, data_dir))
    table, count = typed_table_load(
        spark, typed_incidents(checked), quarantined_incidents(checked),
        fresh_table_name("crime_incidents"), TABLE_DDL, strict=strict,
    )
    quarantined_incidents(checked).write.saveAsTable(f"{table}_quarantine")
    return table, count


def crime_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (incident number, rule) broken, with the number of distinct rows breaking it."""
    checked = checked_rows(incidents(spark, data_dir))
    broken = F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in RULES]), lambda x: x.isNotNull())
    return (
        checked.select("incident_number", F.explode(broken).alias("rule"))
        .groupBy("incident_number", "rule")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def crime_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest value of each text column, in characters and UTF-8 bytes."""
    raw = incidents(spark, data_dir)
    return length_profile(raw, string_columns(raw))


def crime_weekday_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weekday spelling present, its row count and whether it is in the domain."""
    return incidents(spark, data_dir).groupBy("day_of_the_week").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "in_domain", F.coalesce(F.col("day_of_the_week").isin(WEEKDAYS), F.lit(False))
    )


# --------------------------------------------------------------------------
# SQL stating the same results (DuckDB dialect)

_CHECKED_SQL = r"""
d AS (SELECT DISTINCT * FROM crime_incidents),
k AS (SELECT incident_number, count(*) AS copies FROM d GROUP BY incident_number),
checked AS (
  SELECT d.*, k.copies > 1 AS duplicate_key,
         NOT coalesce(day_of_the_week IN ('Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'), false)
           AS bad_weekday,
         coalesce(length(description) > 100, false) AS too_long,
         NOT coalesce(regexp_full_match(occurred_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      AND try_strptime(occurred_on, '%Y-%m-%d') IS NOT NULL, false) AS bad_date,
         (lat IS NOT NULL AND NOT regexp_full_match(lat, '[+-]?[0-9]{1,8}(\.[0-9]{1,10})?'))
         OR (long IS NOT NULL AND NOT regexp_full_match(long, '[+-]?[0-9]{1,8}(\.[0-9]{1,10})?')) AS bad_coordinate
  FROM d JOIN k ON d.incident_number = k.incident_number)
"""

CRIME_TYPED_LOAD_SQL = f"""
WITH {_CHECKED_SQL}
SELECT incident_number, offense_code, description, CAST(occurred_on AS DATE) AS occurred_on, day_of_the_week,
       CAST(lat AS DECIMAL(18,10)) AS lat, CAST(long AS DECIMAL(18,10)) AS long
FROM checked
WHERE NOT (duplicate_key OR bad_weekday OR too_long OR bad_date OR bad_coordinate)
"""

CRIME_CONSTRAINT_VIOLATIONS_SQL = f"""
WITH {_CHECKED_SQL},
r AS (SELECT incident_number, 'duplicate_key' AS rule FROM checked WHERE duplicate_key
      UNION ALL SELECT incident_number, 'bad_weekday' FROM checked WHERE bad_weekday
      UNION ALL SELECT incident_number, 'too_long' FROM checked WHERE too_long
      UNION ALL SELECT incident_number, 'bad_date' FROM checked WHERE bad_date
      UNION ALL SELECT incident_number, 'bad_coordinate' FROM checked WHERE bad_coordinate)
SELECT incident_number, rule, count(*) AS rows FROM r GROUP BY incident_number, rule
"""

CRIME_LENGTH_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", CAST(max(length({c})) AS INTEGER) AS max_length,
        CAST(max(octet_length(encode({c}))) AS INTEGER) AS max_bytes FROM crime_incidents"""
    for c in ["description", "occurred_on", "day_of_the_week", "lat", "long"]
)

CRIME_WEEKDAY_VALUES_SQL = """
SELECT day_of_the_week, count(*) AS rows,
       coalesce(day_of_the_week IN ('Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'), false)
         AS in_domain
FROM crime_incidents GROUP BY day_of_the_week
"""
