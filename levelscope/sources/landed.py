"""Landed CSV result files, kept as raw lines (file, arrival, line number,
text), parsed and typed with Spark SQL expressions.

CSV cells keep a distinction Spark's CSV reader drops: an unquoted empty
field is NULL while a quoted empty field is the empty string.  Lines are
therefore split with a quote-aware pattern and unquoted per field, all inside
built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# The 20 model columns in file order, with their warehouse type and, for
# text, the length limit in UTF-8 bytes.
MODEL_FIELDS: list[tuple[str, str, int | None]] = [
    ("id", "int", None), ("galaxy_name", "text", 200), ("star_label", "text", 5),
    ("prankster", "text", 1), ("deaths", "int", None), ("star_bits", "int", None),
    ("coins", "int", None), ("boss", "text", 1), ("new_enemies", "text", 200),
    ("comet_medal", "text", 1), ("completion_timestamp", "text", 100),
    ("major_sections", "int", None), ("lives_found", "int", None), ("difficulty", "text", 100),
    ("avg_hits", "decimal", None), ("bossIndex", "decimal", None),
    ("prankIndex", "decimal", None), ("enemy_rank", "decimal", None),
    ("trap_rank", "decimal", None), ("power_rank", "decimal", None),
]
MODEL_FIELD_NAMES = [n for n, _, _ in MODEL_FIELDS]
DECIMAL_TYPE = "decimal(18,0)"

# A comma and the field after it, in which quoted stretches may hold commas.  The
# possessive loops never go back, so that a line takes time linear in its length.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|$))*+)'
_INT_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def raw_fields(line: Column) -> Column:
    """The line's fields as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), clean_line(line)), F.lit(_FIELD), F.lit(1))


def unquote(field: Column) -> Column:
    """A quoted field loses its quotes (doubled quotes become one); an
    unquoted empty field is NULL; anything else is kept as it is."""
    quoted = field.rlike(r'^".*"$') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).when(field == "", F.lit(None).cast("string")).otherwise(field)


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of each file name's first delivery (a name that landed again
    counts once)."""
    first = lines.groupBy("file_name").agg(F.min("arrived_at").alias("_first"))
    return (lines.join(first, "file_name")
            .filter(F.col("arrived_at") == F.col("_first")).drop("_first"))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Data lines (line_no > 1) with ``_raw``, the line's fields as written."""
    return lines.filter(F.col("line_no") > 1).withColumn("_raw", raw_fields(F.col("line")))


def field(i: int) -> Column:
    """The i-th (0-based) field of ``_raw``, unquoted; NULL when missing."""
    return unquote(F.try_element_at("_raw", F.lit(i + 1)))


def text_rows(parsed: DataFrame) -> DataFrame:
    """file_name, line_no and the 20 fields as text named by the header;
    missing trailing fields are NULL, extra fields ignored."""
    return parsed.select("file_name", "line_no",
                         *[field(i).alias(n) for i, n in enumerate(MODEL_FIELD_NAMES)])


def _decimal_value(v: Column) -> Column:
    """Exact round half away from zero of decimal text, as DECIMAL(18,0);
    NULL if it does not fit."""
    sign = F.when(v.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    body = F.regexp_replace(v, r"^[+-]", "")
    whole = F.regexp_extract(body, r"^([0-9]*)", 1)
    first_frac = F.regexp_extract(body, r"\.([0-9])", 1)
    up = F.when(first_frac >= F.lit("5"), F.lit(1)).otherwise(F.lit(0))
    magnitude = F.coalesce(F.nullif(whole, F.lit("")), F.lit("0")).try_cast("decimal(38,0)") + up
    value = magnitude * sign
    return F.when(F.abs(value) < F.lit(10**18).cast("decimal(38,0)"),
                  value.cast(DECIMAL_TYPE))


def field_checks(v: Column, kind: str, limit: int | None) -> tuple[Column, Column]:
    """(typed value, failure reason or NULL) for one field's text ``v``."""
    present = v.isNotNull() & (v != "")
    if kind == "int":
        as_int = v.try_cast("int")
        ok = v.rlike(_INT_TEXT) & as_int.isNotNull()
        return F.when(present & ok, as_int), F.when(present & ~ok, F.lit("bad_number"))
    if kind == "decimal":
        value = _decimal_value(v)
        ok = v.rlike(_DECIMAL_TEXT) & value.isNotNull()
        return (F.when(present & ok, value).cast(DECIMAL_TYPE),
                F.when(present & ~ok, F.lit("bad_number")))
    too_long = F.octet_length(v) > limit
    return v, F.when(v.isNotNull() & too_long, F.lit("too_long"))


def _staged(parsed: DataFrame) -> DataFrame:
    """Raw fields (``_v<i>``), typed values and failure reasons (``_r<i>``)
    in two projections, so that each field is examined once."""
    keys = ["file_name", "arrived_at", "line_no"]
    raw = parsed.select(*keys, F.size("_raw").alias("_n"),
                        *[field(i).alias(f"_v{i}") for i in range(len(MODEL_FIELDS))])
    checked = []
    for i, (name, kind, limit) in enumerate(MODEL_FIELDS):
        value, reason = field_checks(F.col(f"_v{i}"), kind, limit)
        checked += [value.alias(name), reason.alias(f"_r{i}")]
    return raw.select(*keys, "_n", *[f"_v{i}" for i in range(len(MODEL_FIELDS))], *checked)


def typed_rows(parsed: DataFrame) -> DataFrame:
    """Typed warehouse values per data line and ``_blocking``: whether a
    value fails or the line has fewer than 20 fields."""
    staged = _staged(parsed)
    blocking = F.col("_n") < len(MODEL_FIELDS)
    for i in range(len(MODEL_FIELDS)):
        blocking = blocking | F.col(f"_r{i}").isNotNull()
    return staged.select("file_name", "arrived_at", "line_no", *MODEL_FIELD_NAMES,
                         blocking.alias("_blocking"))


def error_rows(parsed: DataFrame) -> DataFrame:
    """(file_name, line_no, column_name, raw_value, reason) for every failing
    field, plus a 'missing_fields' or 'extra_fields' row for a short or long
    line."""
    staged = _staged(parsed)
    null_text = F.lit(None).cast("string")
    entries = [F.struct(F.lit(name).alias("column_name"), F.col(f"_v{i}").alias("raw_value"),
                        F.col(f"_r{i}").alias("reason"))
               for i, (name, _, _) in enumerate(MODEL_FIELDS)]
    width = len(MODEL_FIELDS)
    entries.append(F.struct(null_text.alias("column_name"), null_text.alias("raw_value"),
                            F.when(F.col("_n") < width, F.lit("missing_fields"))
                            .when(F.col("_n") > width, F.lit("extra_fields")).alias("reason")))
    return (staged.select("file_name", "line_no", F.explode(F.array(*entries)).alias("_e"))
            .filter(F.col("_e.reason").isNotNull())
            .select("file_name", "line_no", "_e.column_name", "_e.raw_value", "_e.reason"))


def run_folder(file_name: Column) -> Column:
    """The folder of a landed file: its name up to the last '/'."""
    return F.regexp_extract(file_name, r"^(.*)/[^/]*$", 1)
