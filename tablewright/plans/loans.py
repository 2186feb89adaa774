"""Consumer loan export read in chunks: quarantine, typing, profiles, type plan.

The export arrives as text in consecutive chunks (``batch_no``).  A few
spacer rows carry text in ``id``; they are set aside before typing.  Type
inference is done per chunk, as a chunked reader would see it, to show
where a column's apparent type drifts between chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_month_year
from ..functions.numbers import DIGITS_TEXT, clean_flag, clean_percent, clean_term, parse_double
from ..operators.profiling import approx_cardinality_profile, cardinality_profile, null_profile, string_columns
from ..operators.types import (
    apply_type_plan,
    batch_column_types,
    category_codes,
    encode_with_codes,
    logical_bytes,
    narrowest_type,
    numeric_profile,
    type_census,
    type_drift,
)
from ..session import fresh_dir
from ..sources.tables import read_table

TEXT_COLUMNS = [
    "id", "loan_amnt", "term", "int_rate", "grade", "sub_grade", "emp_title", "emp_length", "home_ownership",
    "annual_inc", "verification_status", "issue_d", "loan_status", "pymnt_plan", "purpose", "title", "zip_code",
    "addr_state", "dti", "earliest_cr_line", "revol_util", "initial_list_status", "last_pymnt_d",
    "last_credit_pull_d", "application_type",
]
MONTH_YEAR_COLUMNS = ["issue_d", "earliest_cr_line", "last_pymnt_d", "last_credit_pull_d"]
PLAN_COLUMNS = ["loan_amnt", "term", "int_rate", "annual_inc", "dti", "revol_util"]
CATEGORY_COLUMNS = [
    "grade", "sub_grade", "emp_length", "home_ownership", "verification_status", "loan_status", "purpose",
    "addr_state", "initial_list_status", "application_type",
]
TYPED_TYPES = {
    "id": "bigint", "loan_amnt": "double", "term": "int", "int_rate": "double", "annual_inc": "double",
    "issue_d": "date", "pymnt_plan": "boolean", "dti": "double", "earliest_cr_line": "date", "revol_util": "double",
    "last_pymnt_d": "date", "last_credit_pull_d": "date", "batch_no": "int",
}


def is_spacer(id_col: Column | None = None) -> Column:
    """A row whose id, trimmed, is missing or not all digits."""
    id_col = F.col("id") if id_col is None else id_col
    return ~F.coalesce(F.trim(id_col).rlike(DIGITS_TEXT), F.lit(False))


def typed_loans(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Non-spacer rows with numbers, rates, term, flag and month-year dates converted.

    ``keep`` names extra input columns to carry through unchanged.
    """
    converted = {
        "id": F.trim("id").try_cast("bigint"),
        "loan_amnt": parse_double(F.col("loan_amnt")),
        "term": clean_term(F.col("term")),
        "int_rate": clean_percent(F.col("int_rate")),
        "annual_inc": parse_double(F.col("annual_inc")),
        "pymnt_plan": clean_flag(F.col("pymnt_plan")),
        "dti": parse_double(F.col("dti")),
        "revol_util": clean_percent(F.col("revol_util")),
        **{c: parse_month_year(F.col(c)) for c in MONTH_YEAR_COLUMNS},
    }
    return raw.where(~is_spacer()).select(
        *[converted[c].alias(c) if c in converted else F.col(c) for c in TEXT_COLUMNS], "batch_no", *(keep or [])
    )


def loan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_records")


def write_typed_loans(spark: SparkSession, data_dir: str, path: str, quarantine_path: str) -> None:
    """Write the typed loans and the raw spacer rows as two Parquet tables."""
    raw = loan_records(spark, data_dir)
    typed_loans(raw).write.mode("errorifexists").parquet(path)
    raw.where(is_spacer()).write.mode("errorifexists").parquet(quarantine_path)


def loans_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed loan table, spacer rows beside it, and return it as stored; repeats are kept."""
    path = fresh_dir(spark, "loans")
    write_typed_loans(spark, data_dir, f"{path}/typed", f"{path}/quarantine")
    return spark.read.parquet(f"{path}/typed")


def loan_spacer_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spacer rows with how many of their other fields are filled."""
    others = [c for c in TEXT_COLUMNS if c != "id"]
    filled = sum((F.col(c).isNotNull().cast("int") for c in others), F.lit(0))
    return loan_records(spark, data_dir).where(is_spacer()).select("batch_no", "id", filled.cast("int").alias("filled_fields"))


def loan_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every raw column, spacer rows and repeats included."""
    raw = loan_records(spark, data_dir)
    return null_profile(raw, raw.columns)


def _non_spacer(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan_records(spark, data_dir).where(~is_spacer())


def loan_cardinality_profile(spark: SparkSession, data_dir: str, max_distinct: int = 50) -> DataFrame:
    """Exact distinct-value profile of each text column."""
    rows = _non_spacer(spark, data_dir)
    return cardinality_profile(rows, string_columns(rows), max_distinct)


def loan_cardinality_approx(
    spark: SparkSession, data_dir: str, max_distinct: int = 50, relative_error: float = 0.05
) -> DataFrame:
    """Sketched distinct counts, exact where the count is small."""
    rows = _non_spacer(spark, data_dir)
    return approx_cardinality_profile(rows, string_columns(rows), max_distinct, relative_error)


def _chunk_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_column_types(loan_records(spark, data_dir), "batch_no", TEXT_COLUMNS)


def loan_type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric, text and empty columns in each read chunk."""
    return type_census(_chunk_types(spark, data_dir), "batch_no")


def loan_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns whose inferred type changes between chunks."""
    return type_drift(_chunk_types(spark, data_dir), "batch_no")


def loan_type_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrowest type able to hold each converted numeric column."""
    return narrowest_type(numeric_profile(typed_loans(loan_records(spark, data_dir)), PLAN_COLUMNS))


def apply_loan_type_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed loans with the planned columns cast to their planned types.

    The plan has one row per column, so collecting it is metadata only.
    """
    plan = {r["column"]: r["planned_type"] for r in loan_type_plan(spark, data_dir).collect()}
    return apply_type_plan(typed_loans(loan_records(spark, data_dir)), plan)


def loan_column_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logical bytes per column as raw text and as typed values, one scan.

    The raw values ride along with the typed row as a struct, so raw and
    typed sizes come out of the same aggregate.
    """
    raw = _non_spacer(spark, data_dir).withColumn("_raw", F.struct(*[F.col(c) for c in TEXT_COLUMNS]))
    converted = typed_loans(raw, keep=["_raw"])
    columns = TEXT_COLUMNS + ["batch_no"]
    aggs = []
    for i, c in enumerate(columns):
        if c == "batch_no":
            raw_b = (F.count(F.lit(1)) * 4).cast("bigint")
        else:
            raw_b = logical_bytes(F.col(f"_raw.{c}"), "string")
        typed_b = logical_bytes(F.col(c), TYPED_TYPES.get(c, "string"))
        aggs.append(F.struct(F.lit(c).alias("column"), raw_b.alias("raw_bytes"), typed_b.alias("typed_bytes")).alias(f"_s{i}"))
    one = converted.agg(*aggs)
    rows = one.select(F.explode(F.array(*[F.col(f"_s{i}") for i in range(len(columns))])).alias("s")).select("s.*")
    total = rows.agg(F.lit("total").alias("column"), F.sum("raw_bytes").alias("raw_bytes"),
                     F.sum("typed_bytes").alias("typed_bytes"))
    return rows.unionByName(total).select(
        "column", "raw_bytes", "typed_bytes",
        F.try_divide(F.col("raw_bytes").cast("double"), F.when(F.col("typed_bytes") > 0, F.col("typed_bytes")))
        .alias("ratio"),
    )


def loan_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global code tables of the low-cardinality loan columns."""
    return category_codes(_non_spacer(spark, data_dir), CATEGORY_COLUMNS)


def coded_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-spacer rows with each category value replaced by its global code."""
    rows = _non_spacer(spark, data_dir)
    return encode_with_codes(rows, category_codes(rows, CATEGORY_COLUMNS), CATEGORY_COLUMNS)


def vintages(typed: DataFrame) -> DataFrame:
    """Per issue year and grade: volume, mean rate, and the share charged off among the loans that have ended."""
    repaid, lost = F.col("repaid"), F.col("charged_off")
    return typed.groupBy(F.year("issue_d").alias("issue_year"), "grade").agg(
        F.count("*").alias("loans"), F.sum("loan_amnt").alias("amount"), F.avg("int_rate").alias("mean_int_rate"),
        F.count_if(F.col("loan_status") == "Fully Paid").alias("repaid"),
        F.count_if(F.col("loan_status") == "Charged Off").alias("charged_off"),
    ).withColumn("charge_off_rate", F.try_divide(lost, repaid + lost))


def loan_vintage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the loans of each issue year and grade turned out."""
    return vintages(typed_loans(read_table(spark, data_dir, "loan_records")))


# --------------------------------------------------------------------------
# SQL stating the same results (DuckDB dialect)

_NUM = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _num(expr: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({expr}), {_NUM}) THEN TRY_CAST(trim({expr}) AS DOUBLE) END"


def _month_year(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[A-Za-z]{{3}}-[0-9]{{4}}') THEN "
        f"TRY_CAST(strptime('01-' || lower(substr({c}, 1, 3)) || substr({c}, 4), '%d-%b-%Y') AS DATE) END"
    )


_SPACER = "NOT coalesce(regexp_full_match(trim(id), '[0-9]+'), false)"

_TYPED_SQL = f"""
typed AS (
  SELECT CAST(trim(id) AS BIGINT) AS id, {_num('loan_amnt')} AS loan_amnt,
         CAST(CASE WHEN regexp_full_match(replace(trim(term), ' months', ''), '[+-]?[0-9]+')
                   THEN TRY_CAST(replace(trim(term), ' months', '') AS BIGINT) END AS INTEGER) AS term,
         {_num("regexp_replace(int_rate, '%+$', '')")} AS int_rate,
         grade, sub_grade, emp_title, emp_length, home_ownership, {_num('annual_inc')} AS annual_inc,
         verification_status, {_month_year('issue_d')} AS issue_d, loan_status,
         CASE lower(trim(pymnt_plan)) WHEN 'y' THEN true WHEN 'n' THEN false END AS pymnt_plan,
         purpose, title, zip_code, addr_state, {_num('dti')} AS dti,
         {_month_year('earliest_cr_line')} AS earliest_cr_line,
         {_num("regexp_replace(revol_util, '%+$', '')")} AS revol_util, initial_list_status,
         {_month_year('last_pymnt_d')} AS last_pymnt_d, {_month_year('last_credit_pull_d')} AS last_credit_pull_d,
         application_type, batch_no
  FROM loan_records WHERE NOT ({_SPACER}))
"""

LOANS_TYPED_LOAD_SQL = f"WITH {_TYPED_SQL} SELECT * FROM typed"

LOAN_SPACER_QUARANTINE_SQL = (
    "SELECT batch_no, id, CAST(("
    + " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in TEXT_COLUMNS if c != "id")
    + f") AS INTEGER) AS filled_fields FROM loan_records WHERE {_SPACER}"
)

LOAN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(*) FILTER (WHERE {c} IS NULL) AS nulls, count({c}) AS non_nulls,
        count(*) FILTER (WHERE {c} IS NULL) * 1.0 / count(*) AS null_share FROM loan_records"""
    for c in TEXT_COLUMNS + ["batch_no"]
)

LOAN_CARDINALITY_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count({c}) AS "values", count(DISTINCT {c}) AS "distinct",
        CASE WHEN count({c}) = 0 THEN NULL ELSE count(DISTINCT {c}) * 1.0 / count({c}) END AS unique_ratio,
        count(DISTINCT {c}) > 0 AND count(DISTINCT {c}) <= 50 AS category_candidate
        FROM loan_records WHERE NOT ({_SPACER})"""
    for c in TEXT_COLUMNS
)

_CHUNK_TYPES_SQL = "chunk_types AS (" + " UNION ALL ".join(
    f"""SELECT batch_no, '{c}' AS "column", count(*) AS rows,
        CASE WHEN count({c}) = 0 THEN 'empty'
             WHEN count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match(trim({c}), {_NUM})) = 0
             THEN 'numeric' ELSE 'string' END AS type
        FROM loan_records GROUP BY batch_no"""
    for c in TEXT_COLUMNS
) + ")"

LOAN_TYPE_CENSUS_SQL = f"""
WITH {_CHUNK_TYPES_SQL}
SELECT batch_no, any_value(rows) AS rows,
       CAST(count(*) FILTER (WHERE type = 'numeric') AS INTEGER) AS numeric_columns,
       CAST(count(*) FILTER (WHERE type = 'string') AS INTEGER) AS string_columns,
       CAST(count(*) FILTER (WHERE type = 'empty') AS INTEGER) AS empty_columns
FROM chunk_types GROUP BY batch_no
"""

LOAN_TYPE_DRIFT_SQL = f"""
WITH {_CHUNK_TYPES_SQL},
d AS (SELECT "column" FROM chunk_types GROUP BY "column"
      HAVING count(*) FILTER (WHERE type = 'numeric') > 0 AND count(*) FILTER (WHERE type = 'string') > 0)
SELECT "column", type, count(*) AS batches, min(batch_no) AS first_batch
FROM chunk_types WHERE "column" IN (SELECT "column" FROM d) GROUP BY "column", type
"""

LOAN_TYPE_PLAN_SQL = f"WITH {_TYPED_SQL}, prof AS (" + " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count({c}) AS filled, bool_and(CAST({c} AS DOUBLE) = floor({c})) AS all_whole,
        count(*) > count({c}) AS has_null, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max,
        bool_and(CAST(CAST({c} AS FLOAT) AS DOUBLE) = CAST({c} AS DOUBLE)) AS float_safe FROM typed"""
    for c in PLAN_COLUMNS
) + """)
SELECT "column", all_whole, has_null, min, max,
       CASE WHEN all_whole AND NOT has_null AND min >= -128 AND max <= 127 THEN 'tinyint'
            WHEN all_whole AND NOT has_null AND min >= -32768 AND max <= 32767 THEN 'smallint'
            WHEN all_whole AND NOT has_null AND min >= -2147483648 AND max <= 2147483647 THEN 'int'
            WHEN all_whole AND NOT has_null AND min >= -9223372036854775808 AND max <= 9223372036854775807 THEN 'bigint'
            WHEN float_safe THEN 'float' ELSE 'double' END AS planned_type
FROM prof WHERE filled > 0
"""


def _footprint_row(c: str) -> str:
    raw = "(SELECT count(*) * 4 FROM ns)" if c == "batch_no" else f"(SELECT coalesce(sum(octet_length(encode({c}))), 0) FROM ns)"
    t = TYPED_TYPES.get(c, "string")
    if t == "string":
        typed = f"(SELECT coalesce(sum(octet_length(encode({c}))), 0) FROM typed)"
    else:
        width = {"bigint": 8, "double": 8, "int": 4, "date": 4, "boolean": 1}[t]
        typed = f"(SELECT count(*) * {width} FROM typed)"
    return f"""SELECT '{c}' AS "column", CAST({raw} AS BIGINT) AS raw_bytes, CAST({typed} AS BIGINT) AS typed_bytes"""


LOAN_COLUMN_FOOTPRINT_SQL = (
    f"WITH {_TYPED_SQL}, "
    f"ns AS (SELECT * FROM loan_records WHERE NOT ({_SPACER})), "
    "cols AS (" + " UNION ALL ".join(_footprint_row(c) for c in TEXT_COLUMNS + ["batch_no"]) + "), "
    "allr AS (SELECT * FROM cols UNION ALL SELECT 'total', sum(raw_bytes), sum(typed_bytes) FROM cols) "
    'SELECT "column", raw_bytes, typed_bytes, CASE WHEN typed_bytes = 0 THEN NULL '
    "ELSE raw_bytes * 1.0 / typed_bytes END AS ratio FROM allr"
)

LOAN_CATEGORY_CODES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code, rows
        FROM (SELECT {c} AS value, count(*) AS rows FROM loan_records
              WHERE NOT ({_SPACER}) AND {c} IS NOT NULL GROUP BY {c})"""
    for c in CATEGORY_COLUMNS
)

LOAN_VINTAGE_REPORT_SQL = f"""
WITH {_TYPED_SQL}
SELECT CAST(year(issue_d) AS INTEGER) AS issue_year, grade, count(*) AS loans, sum(loan_amnt) AS amount, avg(int_rate) AS mean_int_rate,
       count(*) FILTER (WHERE loan_status = 'Fully Paid') AS repaid, count(*) FILTER (WHERE loan_status = 'Charged Off') AS charged_off,
       count(*) FILTER (WHERE loan_status = 'Charged Off')
         / nullif(count(*) FILTER (WHERE loan_status IN ('Fully Paid', 'Charged Off')), 0) AS charge_off_rate
FROM typed GROUP BY 1, 2
"""
