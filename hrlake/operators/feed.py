"""Landed JSON-lines feed: validate each line against the declared bronze schema.

A line becomes a bronze row only when it is exactly one JSON object whose
fields have the declared JSON types. Validation is done on Spark's VARIANT
type (``try_parse_json``, ``schema_of_variant``, ``try_variant_get``), so it
runs in the JVM with no Python per line, and the schema is declared here,
never inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlake.operators.audits import utc_date

# Bronze fields in declared order, with the JSON type each one must have.
FEED_FIELDS = [
    ("employee_id", "string"),
    ("first_name", "string"),
    ("last_name", "string"),
    ("email", "string"),
    ("department", "string"),
    ("job_title", "string"),
    ("salary", "number"),
    ("hire_date", "date"),
    ("location", "string"),
    ("status", "string"),
    ("ingestion_timestamp", "timestamp"),
]
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"

SKIPPED, VALID, REJECTED = "skipped", "valid", "rejected"
NOT_JSON_OBJECT, BAD_FIELD = "not_json_object", "bad_field"

BRONZE_FEED_COLUMNS = [name for name, _ in FEED_FIELDS] + ["file_path", "line_number"]
QUARANTINE_COLUMNS = ["file_path", "line_number", "landed_at", "reason", "bad_field", "line"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_path, line_number): a file landed again adds nothing."""
    return lines.dropDuplicates(["file_path", "line_number"])


def _computed_once(df: DataFrame, keep: list[str], new: list[Column]) -> DataFrame:
    """The columns ``keep``, and ``new`` ones that are computed once for each row.

    Filters and later columns see them as a generated row. Of a plain column, the
    optimizer puts copies of its whole expression wherever it is used.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*new))))


def _ok(name: str, kind: str) -> Column:
    """True when field ``name`` is absent, JSON null, or of its declared JSON type."""
    t, text = F.col(f"_t_{name}"), F.col(f"_s_{name}")
    if kind == "string":
        ok = t == "STRING"
    elif kind == "number":
        # A number beyond the range of doubles would become infinite.
        ok = t.rlike(NUMERIC_TYPES) & (F.abs(F.try_variant_get(F.col(f"_f_{name}"), "$", "double")) < float("inf"))
    elif kind == "date":
        ok = (t == "STRING") & text.rlike(DATE_PATTERN) & F.col(f"_d_{name}").isNotNull()
    else:
        ok = (t == "STRING") & text.rlike(TIMESTAMP_PATTERN) & F.col(f"_d_{name}").isNotNull()
    return t.isNull() | (t == "VOID") | F.coalesce(ok, F.lit(False))


def _repair_values(parsed: DataFrame) -> DataFrame:
    """Read a salary such as "R 512000" and a hire date such as "14/03/2021" as meant, and flag both.

    A value is replaced only if the other format gives a finite number or a real date.
    """
    number = F.when(F.col("_s_salary").rlike(r"^R [0-9]+(\.[0-9]+)?\z"), F.substring("_s_salary", 3, 1_000_000_000).try_cast("double"))
    written = F.col("_s_hire_date")
    day = F.concat_ws("-", written.substr(7, 4), written.substr(4, 2), written.substr(1, 2))
    day = F.when(written.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z") & F.try_to_date(day, "yyyy-MM-dd").isNotNull(), day)
    flagged = parsed.select(
        "*", F.when((F.col("_t_salary") == "STRING") & (number < float("inf")), number).alias("_n_salary"),
        F.when(F.col("_t_hire_date") == "STRING", day).alias("_n_hire_date"))
    salary = F.col("_n_salary").isNotNull()
    return flagged.withColumns({
        "salary_repaired": salary, "hire_date_repaired": F.col("_n_hire_date").isNotNull(),
        "_f_salary": F.when(salary, F.try_parse_json(F.col("_n_salary").cast("string"))).otherwise(F.col("_f_salary")),
        "_t_salary": F.when(salary, "DOUBLE").otherwise(F.col("_t_salary")),
        "_s_hire_date": F.coalesce("_n_hire_date", "_s_hire_date")}).drop("_n_salary", "_n_hire_date")


def classify_lines(lines: DataFrame, keep: tuple[str, ...] = (), repair: bool = False) -> DataFrame:
    """Classify each distinct line as skipped, valid or rejected, and parse valid ones.

    Adds ``klass``, ``reason`` and ``bad_field`` plus the eleven typed bronze
    fields (NULL unless the line is valid). The work is staged in successive
    projections so each field is extracted from the parsed line only once.
    With ``repair``, salaries and hire dates in another known format count as
    what they mean, and ``salary_repaired`` and ``hire_date_repaired`` say so.
    """
    base = ["file_path", "line_number", "landed_at", "line", *keep]
    text = F.regexp_replace(F.col("line"), "^\ufeff", "")
    # The parser ignores text after the value it has read. In brackets, a second value
    # shows; as a field, so does text that closes the brackets early.
    s1 = lines.select(*base, text.alias("_text"),
                      F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).alias("_w"),
                      F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull().alias("_whole"))
    single_object = (F.col("_w").isNotNull() & F.col("_whole")
                     & F.coalesce(F.schema_of_variant(F.col("_w")).startswith("ARRAY<OBJECT"), F.lit(False))
                     & F.try_variant_get(F.col("_w"), "$[1]", "variant").isNull())
    s2 = s1.select(*base, "_text",
                   F.when(single_object, F.try_variant_get(F.col("_w"), "$[0]", "variant")).alias("_v"))
    s3 = _computed_once(s2, [*base, "_text", "_v"], [F.try_variant_get(F.col("_v"), f"$.{name}", "variant").alias(f"_f_{name}")
                                                     for name, _ in FEED_FIELDS])
    typed = []
    for name, kind in FEED_FIELDS:
        f = F.col(f"_f_{name}")
        typed += [F.schema_of_variant(f).alias(f"_t_{name}"), F.try_variant_get(f, "$", "string").alias(f"_s_{name}")]
    s4 = s3.select(*base, "_text", "_v", *[F.col(f"_f_{n}") for n, _ in FEED_FIELDS], *typed)
    if repair:
        s4, base = _repair_values(s4), [*base, "salary_repaired", "hire_date_repaired"]
    parsed = []
    for name, kind in FEED_FIELDS:
        if kind == "date":
            parsed.append(F.try_to_date(F.col(f"_s_{name}"), "yyyy-MM-dd").alias(f"_d_{name}"))
        elif kind == "timestamp":
            parsed.append(F.try_to_timestamp(F.col(f"_s_{name}"), F.lit("yyyy-MM-dd'T'HH:mm:ssX")).alias(f"_d_{name}"))
    s5 = s4.select("*", *parsed)
    bad = None
    for name, kind in FEED_FIELDS:
        cond = ~_ok(name, kind)
        bad = F.when(cond, F.lit(name)) if bad is None else bad.when(cond, F.lit(name))
    s6 = s5.select("*", F.col("_text").rlike(r"^\s*$").alias("_blank"),
                   F.when(F.col("_v").isNotNull(), bad).alias("_bad"))
    klass = (F.when(F.col("_blank"), F.lit(SKIPPED))
             .when(F.col("_v").isNull() | F.col("_bad").isNotNull(), F.lit(REJECTED))
             .otherwise(F.lit(VALID)))
    s7 = s6.select("*", klass.alias("klass"))
    valid = F.col("klass") == VALID
    values = []
    for name, kind in FEED_FIELDS:
        if kind == "string":
            val = F.col(f"_s_{name}")
        elif kind == "number":
            val = F.try_variant_get(F.col(f"_f_{name}"), "$", "double")
        else:
            val = F.col(f"_d_{name}")
        values.append(F.when(valid, val).alias(name))
    reason = (F.when(F.col("klass") != REJECTED, F.lit(None).cast("string"))
              .when(F.col("_v").isNull(), F.lit(NOT_JSON_OBJECT))
              .otherwise(F.lit(BAD_FIELD)))
    bad_field = F.when(F.col("klass") == REJECTED, F.col("_bad")).alias("bad_field")
    return _computed_once(s7, base, [F.col("klass"), reason.alias("reason"), bad_field, *values])


def valid_rows(classified: DataFrame) -> DataFrame:
    """Bronze rows of the valid lines: the eleven fields plus file_path and line_number."""
    return classified.filter(F.col("klass") == VALID).select(*BRONZE_FEED_COLUMNS)


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Rejected lines with the reason and the first offending field."""
    return classified.filter(F.col("klass") == REJECTED).select(*QUARANTINE_COLUMNS)


def feed_file_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: distinct lines, extra landed copies, and lines per class."""
    per_line = (lines.groupBy("file_path", "line_number")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.min("landed_at").alias("first_landed_at"),
                     F.max("landed_at").alias("last_landed_at"),
                     F.any_value("line").alias("line")))
    classified = classify_lines(per_line.withColumn("landed_at", F.col("first_landed_at")),
                                keep=("copies", "first_landed_at", "last_landed_at"))
    return (classified.groupBy("file_path")
            .agg(F.count(F.lit(1)).alias("lines"),
                 (F.sum("copies") - F.count(F.lit(1))).alias("extra_copies"),
                 F.count_if(F.col("klass") == SKIPPED).alias("skipped"),
                 F.count_if(F.col("klass") == VALID).alias("valid"),
                 F.count_if(F.col("klass") == REJECTED).alias("rejected"),
                 F.min("first_landed_at").alias("first_landed_at"),
                 F.max("last_landed_at").alias("last_landed_at"))
            .select("file_path", "lines", F.col("extra_copies").cast("long"), "skipped", "valid", "rejected",
                    "first_landed_at", "last_landed_at")
            .orderBy("file_path"))


def feed_lateness(classified: DataFrame, late_seconds: int = 86400) -> DataFrame:
    """Daily delay (landing minus extraction, whole seconds) of valid feed records."""
    v = classified.filter((F.col("klass") == VALID) & F.col("ingestion_timestamp").isNotNull())
    lag = F.floor((F.unix_micros("landed_at") - F.unix_micros("ingestion_timestamp")) / F.lit(1000000.0))
    return (v.withColumn("lag", lag.cast("long"))
            .withColumn("landed_date", utc_date("landed_at"))
            .groupBy("landed_date")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("lag") > late_seconds).alias("late_records"),
                 F.max("lag").alias("max_lag_seconds"),
                 F.min("lag").alias("min_lag_seconds"))
            .orderBy("landed_date"))


def quarantine_summary(classified: DataFrame) -> DataFrame:
    """Rejected lines per UTC landing date, reason and offending field, with the files involved."""
    rejected = classified.filter(F.col("klass") == REJECTED)
    return (rejected.groupBy(utc_date("landed_at").alias("landed_date"), "reason", "bad_field")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("file_path").alias("files"))
            .select("landed_date", "reason", "bad_field", "lines", F.col("files").cast("long"))
            .orderBy("landed_date", "reason", "bad_field"))
