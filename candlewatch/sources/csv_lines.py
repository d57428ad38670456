"""Typed candles from raw CSV exports, bound by header name.

The exports arrive as a table of physical lines (``path, line_no, line``); line 1
of each file is its header.  Parsing is plain Spark SQL on arrays: strip a
trailing carriage return, split on commas, drop wrapping double quotes, then
look each required column up by its exact header name (``array_position``), so
column order and extra columns do not matter.  Headers are one row per file and
are joined to the data lines on ``path``; Spark's adaptive execution broadcasts
that side when its measured size is small and splits a skewed file otherwise.

A field is *valid* when it is a number (plain or exponent form, optional sign),
empty, or one of the null words below; a file is *usable* when it has lines,
its header names all six required columns and every required field is valid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewatch.functions.timefmt import DEFAULT_LOCAL_ZONE, LOCAL_DATETIME_COLUMN
from candlewatch.operators.features import prepared_features
from candlewatch.sources.bars import first_line_bars
from candlewatch.schema import BAR_VALUES

REQUIRED_COLUMNS = ("timestamp", *BAR_VALUES)

# Field texts read as null, besides the empty field.
NULL_WORDS = ("NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None")

# A decimal number in plain or exponent form with an optional sign.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

FILE_KEY = ("path",)
MIN_FEATURE_ROWS = 31


def split_fields(line: Column) -> Column:
    """The fields of a CSV line: trailing CR removed, split on commas, wrapping quotes dropped."""
    clean = F.regexp_replace(line, r"\r$", "")
    fields = F.split(clean, ",", -1)
    return F.transform(fields, lambda f: F.regexp_replace(f, r'^"(.*)"$', "$1"))


def is_null_text(field: Column) -> Column:
    return (field == "") | field.isin(*NULL_WORDS)


def is_number_text(field: Column) -> Column:
    return field.rlike(NUMBER_PATTERN)


def parse_double(field: Column) -> Column:
    return F.when(is_number_text(field), field.try_cast("double"))


def parse_millis(field: Column) -> Column:
    """Epoch milliseconds from plain or exponent text, kept exact through a decimal; null if out of range."""
    return F.when(is_number_text(field), field.try_cast("decimal(38,6)").try_cast("long"))


def split_lines(csv_lines: DataFrame) -> DataFrame:
    """``path, line_no, fields`` for every line."""
    return csv_lines.select("path", "line_no", split_fields(F.col("line")).alias("fields"))


def headers(csv_lines: DataFrame) -> DataFrame:
    """One row per file with lines: ``path``, required-column positions (0 if absent), ``data_lines``, ``header_ok``."""
    head = split_lines(csv_lines.filter(F.col("line_no") == 1)).select("path", F.col("fields").alias("_header"))
    head = head.dropDuplicates(["path"])
    counts = csv_lines.groupBy("path").agg(F.count_if(F.col("line_no") > 1).alias("data_lines"))
    per_file = counts.join(head, "path", "left")
    pos = {c: F.coalesce(F.array_position(F.col("_header"), c), F.lit(0)).cast("int") for c in REQUIRED_COLUMNS}
    has_all = F.lit(True)
    for c in REQUIRED_COLUMNS:
        has_all = has_all & (pos[c] > 0)
    return per_file.select("path", "data_lines", *[pos[c].alias(f"_pos_{c}") for c in REQUIRED_COLUMNS], has_all.alias("header_ok"))


def typed_lines(csv_lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Every data line of a file whose header names all required columns, with raw texts and typed values.

    Columns: ``path, line_no``, the six typed columns, and ``fields_ok`` (all six texts valid).
    ``heads`` is the output of :func:`headers` when the caller has already stored it.
    """
    parts = split_lines(csv_lines).filter(F.col("line_no") > 1)
    heads = (headers(csv_lines) if heads is None else heads).filter(F.col("header_ok"))
    joined = parts.join(heads, "path")
    texts = {c: F.try_element_at(F.col("fields"), F.col(f"_pos_{c}")) for c in REQUIRED_COLUMNS}
    valid = F.lit(True)
    for c in REQUIRED_COLUMNS:
        t = F.coalesce(texts[c], F.lit(""))
        parsed = parse_millis(t) if c == "timestamp" else parse_double(t)
        valid = valid & (is_null_text(t) | parsed.isNotNull())
    typed = [parse_millis(texts["timestamp"]).alias("timestamp")] + [parse_double(texts[c]).alias(c) for c in BAR_VALUES]
    return joined.select("path", "line_no", *typed, valid.alias("fields_ok"))


def file_validity(csv_lines: DataFrame, typed: DataFrame | None = None, heads: DataFrame | None = None) -> DataFrame:
    """Per file with lines: ``data_lines``, ``header_ok`` and ``fields_ok`` (every required field valid).

    ``typed`` and ``heads`` are the outputs of :func:`typed_lines` and :func:`headers` when the caller has already
    stored them.
    """
    heads = headers(csv_lines) if heads is None else heads
    typed = typed_lines(csv_lines, heads) if typed is None else typed
    bad = typed.groupBy("path").agg(F.count_if(~F.col("fields_ok")).alias("_bad"))
    return heads.join(bad, "path", "left").select(
        "path", "data_lines", "header_ok", (F.col("header_ok") & (F.coalesce(F.col("_bad"), F.lit(0)) == 0)).alias("fields_ok")
    )


def file_digests(csv_lines: DataFrame) -> DataFrame:
    """``path`` and ``digest`` of each file with lines; the digest changes with any line, its number or its copies."""
    line_hash = F.xxhash64("line_no", "line").cast("decimal(20,0)")
    total = F.concat_ws(":", F.count(F.lit(1)), F.sum(line_hash))
    return csv_lines.groupBy("path").agg(total.alias("digest"))


def usable_lines(csv_lines: DataFrame, typed: DataFrame | None = None, validity: DataFrame | None = None) -> DataFrame:
    """Typed data lines of usable files only."""
    rows = typed_lines(csv_lines) if typed is None else typed
    validity = file_validity(csv_lines, rows) if validity is None else validity
    good = validity.filter(F.col("fields_ok")).select("path")
    return rows.join(good, "path", "left_semi").drop("fields_ok")


def csv_candle_scan(csv_lines: DataFrame, path: str) -> DataFrame:
    """Typed rows of one export, in line order.

    Raises ValueError if the file has no lines, lacks a required column or has other text in a number field.
    """
    one = csv_lines.filter(F.col("path") == F.lit(path))
    state = file_validity(one).first()
    if state is None or not state.fields_ok:
        raise ValueError(f"{path}: {'no such export' if state is None else 'unusable export'}")
    return usable_lines(one).select("line_no", *REQUIRED_COLUMNS).orderBy("line_no")


def symbol_file_scan(candle_files: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """All registered exports in one scan, labelled with venue and symbol; unreadable texts become null."""
    rows = typed_lines(csv_lines).drop("fields_ok")
    registry = candle_files.select("path", "venue", "symbol")
    return rows.join(registry, "path").select("path", "line_no", "venue", "symbol", *REQUIRED_COLUMNS)


def csv_candle_rows(candle_files: DataFrame, csv_lines: DataFrame, typed: DataFrame | None = None, validity: DataFrame | None = None) -> DataFrame:
    """Candle rows of every usable registered export: ``path, line_no, venue, symbol`` and the six columns."""
    rows = usable_lines(csv_lines, typed, validity)
    registry = candle_files.select("path", "venue", "symbol")
    return rows.join(registry, "path").select("path", "line_no", "venue", "symbol", *REQUIRED_COLUMNS)


def file_bars(candle_rows: DataFrame) -> DataFrame:
    """The bars of each file's series (key ``path``; repeated timestamps: first line wins)."""
    return first_line_bars(candle_rows.select("path", "line_no", *REQUIRED_COLUMNS), FILE_KEY)


def file_features(candle_rows: DataFrame) -> DataFrame:
    """Prepared features of each file's series."""
    return prepared_features(file_bars(candle_rows), FILE_KEY)


def file_status(
    candle_files: DataFrame,
    csv_lines: DataFrame,
    typed: DataFrame | None = None,
    validity: DataFrame | None = None,
    rows: DataFrame | None = None,
    feature_rows: DataFrame | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """One row per registered file: ``path, venue, symbol, status, data_lines`` and the columns ``carried``.

    ``missing`` (no lines), ``malformed`` (a required column absent or a required
    field not valid), ``too_short`` (at most 30 feature rows), otherwise ``ok``.
    ``typed``, ``validity`` and ``rows`` may be passed in when already stored, so
    that the lines are parsed once per job, and so may the number of ``feature_rows`` by ``path``; ``carried`` names
    further columns of it.
    """
    validity = file_validity(csv_lines, typed) if validity is None else validity
    if feature_rows is None:
        rows = csv_candle_rows(candle_files, csv_lines, typed, validity) if rows is None else rows
        feature_rows = file_features(rows).groupBy("path").agg(F.count(F.lit(1)).alias("feature_rows"))
    registry = candle_files.select("path", "venue", "symbol")
    j = registry.join(validity, "path", "left").join(feature_rows.select("path", "feature_rows", *carried), "path", "left")
    status = (
        F.when(F.col("data_lines").isNull(), F.lit("missing"))
        .when(~F.col("fields_ok"), F.lit("malformed"))
        .when(F.coalesce(F.col("feature_rows"), F.lit(0)) < MIN_FEATURE_ROWS, F.lit("too_short"))
        .otherwise(F.lit("ok"))
    )
    data_lines = F.coalesce(F.col("data_lines"), F.lit(0)).cast("long")
    return j.select("path", "venue", "symbol", status.alias("status"), data_lines.alias("data_lines"), *carried)


def _local_time_text(field: Column, zone: str) -> Column:
    """Wall-clock time in ``zone`` with its offset, from epoch milliseconds as text; empty if there is no such date."""
    micros = F.when(is_number_text(field), (field.try_cast("decimal(18,3)") * 1000).cast("long"))
    # Two days beyond the years 1 to 9999: whatever the zone, the year of the local time decides.
    micros = F.when(micros.between(-62135769600000000, 253402473600000000), micros)
    utc = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(secs=micros.cast("decimal(24,6)") / F.lit(1000000))
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    offset = F.abs(local - utc)
    hours, minutes, seconds = [F.extract(F.lit(unit), offset).cast("int") for unit in ("HOUR", "MINUTE", "SECOND")]
    fraction = F.pmod(micros, F.lit(1000000))
    text = F.concat(
        F.substring(local.cast("string"), 1, 19),
        F.when(fraction > 0, F.format_string(".%06d", fraction)).otherwise(""),
        F.when(local < utc, "-").otherwise("+"),
        F.format_string("%02d:%02d", hours, minutes),
        F.when(seconds > 0, F.format_string(":%02d", seconds)).otherwise(""),
    )
    return F.coalesce(F.when(F.year(local).between(1, 9999), text), F.lit(""))


def with_local_time_field(csv_lines: DataFrame, zone: str = DEFAULT_LOCAL_ZONE) -> DataFrame:
    """The same lines with the local time as a new field after ``timestamp``; all other characters stay.

    Files whose header lacks ``timestamp`` or already names the new field, and lines too short to hold a timestamp,
    come back unchanged.
    """
    names = split_fields(F.col("line"))
    heads = csv_lines.filter("line_no = 1").dropDuplicates(["path"]).filter(~F.array_contains(names, LOCAL_DATETIME_COLUMN))
    heads = heads.select("path", F.array_position(names, "timestamp").cast("int").alias("_at")).filter("_at > 0")
    joined = csv_lines.join(heads, "path", "left")
    raw = F.split(F.regexp_replace("line", r"\r$", ""), ",", -1)
    added = F.when(F.col("line_no") == 1, F.lit(LOCAL_DATETIME_COLUMN)).otherwise(
        _local_time_text(F.try_element_at(split_fields(F.col("line")), F.col("_at")), zone)
    )
    changed = F.concat(
        F.array_join(F.slice(raw, F.lit(1), F.col("_at")), ","), F.lit(","), added,
        F.when(F.size(raw) > F.col("_at"), F.concat(F.lit(","), F.array_join(F.slice(raw, F.col("_at") + 1, F.size(raw)), ","))).otherwise(""),
        F.when(F.col("line").endswith("\r"), "\r").otherwise(""),
    )
    return joined.select("path", "line_no", F.when(F.size(raw) >= F.col("_at"), changed).otherwise(F.col("line")).alias("line"))
