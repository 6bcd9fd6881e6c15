"""Parsers that turn line tables ``(line_id, file_name, value)`` into records.

Text folders are read with :func:`read_text_folder`, which gives the same line
table shape as the parquet line tables, so every parser works on both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sluice.functions.parse import fixed_field, parse_int32
from sluice.functions.text import split_first, split_last

# Quality codes of a trustworthy air temperature reading in the weather
# records, and the value that marks a missing temperature.
WEATHER_GOOD_QUALITY = ("0", "1", "4", "5", "9")
WEATHER_MISSING = 9999
# A temperature field is a sign followed by four digits, e.g. +0022 or -0011.
WEATHER_TEMP_PATTERN = r"^[+-][0-9]{4}$"
# 0-based [start, end) character ranges of the fixed-width weather fields.
WEATHER_FIELDS = {"station": (4, 10), "year": (15, 19), "temperature": (87, 92), "quality": (92, 93)}
WEATHER_MIN_LENGTH = 93

# Header lines of the registry files, recognised by content.
REGISTRY_HEADER_MARKERS = ("factoryname", "addressID")
# The header of child-parent files: its first field.
KIN_HEADER_FIRST_FIELD = "child"


# Holds the text of rows that could not be read.
BAD_RECORD = "bad_record"


def read_text_folder(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Every line of a file or of all files in folders: ``(file_name, line_id, value)``."""
    df = spark.read.text(paths if isinstance(paths, str) else list(paths))
    return df.select(F.col("_metadata.file_path").alias("file_name"), F.monotonically_increasing_id().alias("line_id"), "value")


def parse_numbers(lines: DataFrame, value: str = "value", mode: str = "drop") -> DataFrame:
    """Add ``parsed`` (int) to each line; ``mode`` is ``drop`` or ``fail``.

    ``drop`` leaves ``parsed`` NULL on bad lines so the caller can split them
    off; ``fail`` raises on the first bad line the job meets.
    """
    parsed = parse_int32(F.col(value))
    if mode == "fail":
        parsed = F.when(
            parsed.isNull(),
            F.raise_error(F.concat(F.lit("not a 32-bit integer line: "), F.coalesce(F.col(value), F.lit("NULL")))),
        ).otherwise(parsed)
    elif mode != "drop":
        raise ValueError("mode must be 'drop' or 'fail'")
    return lines.withColumn("parsed", parsed)


def parse_day_values(lines: DataFrame, value: str = "value", strict: bool = False) -> DataFrame:
    """Add ``day`` and ``y`` of ``day,value`` lines of two whole numbers.

    Both are NULL on any other line; ``strict`` fails on such a line instead.
    """
    good = F.coalesce(F.col(value).rlike(r"^-?[0-9]+,-?[0-9]+\z"), F.lit(False))
    if strict:
        good = good | F.raise_error(F.concat(F.lit("not a day,value line: "), F.coalesce(F.col(value), F.lit("NULL")))).cast("boolean")
    number = lambda n: F.when(good, F.get(F.split(value, ","), n))
    return lines.withColumns({"day": number(0).try_cast("decimal(38,0)"), "y": number(1).cast("double")})


def parse_edges(lines: DataFrame, value: str = "value") -> DataFrame:
    """``child parent`` lines to ``(child, parent)``, split at the first space.

    Header lines (first field ``child``) are dropped wherever they stand, and
    lines without a space are dropped.  The parent keeps any inner and
    trailing blanks.
    """
    child, parent = split_first(F.col(value))
    return (
        lines.select(child.alias("child"), parent.alias("parent"))
        .filter(F.col("parent").isNotNull())
        .filter(F.col("child") != KIN_HEADER_FIRST_FIELD)
    )


def is_registry_header(col: Column) -> Column:
    """True for a registry header line, recognised by its content."""
    cond = F.lit(False)
    for marker in REGISTRY_HEADER_MARKERS:
        cond = cond | col.contains(marker)
    return cond


def route_records(lines: DataFrame, value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Split a mixed scan of address and factory lines into typed records.

    ``(keep..., kind, id, name)``: a line starting with a digit is an address
    ``ID NAME`` (id before the first space); any other is a factory
    ``NAME ID`` (id after the last space).  Header lines are dropped.
    """
    v = F.col(value)
    a_id, a_name = split_first(v)
    f_name, f_id = split_last(v)
    is_address = v.rlike("^[0-9]")
    return lines.filter(~is_registry_header(v)).select(
        *keep,
        F.when(is_address, F.lit("address")).otherwise(F.lit("factory")).alias("kind"),
        F.when(is_address, a_id).otherwise(f_id).alias("id"),
        F.when(is_address, F.coalesce(a_name, F.lit(""))).otherwise(f_name).alias("name"),
    )


def parse_weather(lines: DataFrame, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Fixed-width weather lines to typed fields plus ``malformed`` and ``valid``.

    A line shorter than 93 characters or with a temperature field that is not
    a sign and four digits is malformed: its fields are NULL.  A well-formed
    line is valid when the temperature is not the missing marker and the
    quality code is a trustworthy one.
    """
    v = F.col(line)
    fields = {name: fixed_field(v, s, e) for name, (s, e) in WEATHER_FIELDS.items()}
    malformed = (F.length(v) < WEATHER_MIN_LENGTH) | ~fields["temperature"].rlike(WEATHER_TEMP_PATTERN)
    temperature = fields["temperature"].try_cast("int")

    def ok(c: Column) -> Column:
        return F.when(~malformed, c)

    return lines.select(
        *keep,
        ok(fields["station"]).alias("station"),
        ok(fields["year"]).alias("year"),
        ok(temperature).alias("temperature"),
        ok(fields["quality"]).alias("quality"),
        malformed.alias("malformed"),
        ok((temperature != WEATHER_MISSING) & fields["quality"].isin(*WEATHER_GOOD_QUALITY)).alias("valid"),
    )


def read_series(spark: SparkSession, folder: str) -> DataFrame:
    """Series files, one series per file: ``(series, t, y)``.

    ``series`` is the file's name, ``t`` the 0-based position of a value in
    its file and ``y`` the value; any run of whitespace separates values.
    Each file is read whole (a series is one file), so files are parallel.
    """
    files = spark.read.text(folder, wholetext=True).select(
        F.col("_metadata.file_name").alias("series"), "value"
    )
    values = F.regexp_extract_all(F.col("value"), F.lit(r"[^ \t\n\r\f\u000B]+"), 0)
    return files.select("series", F.posexplode(values).alias("t", "_y")).select(
        "series", F.col("t").cast("int"), F.col("_y").cast("double").alias("y")
    )


def convert_rating_lines(spark: SparkSession, source: str, dest: str) -> DataFrame:
    """``user::item::rating::time`` lines -> ``user,item`` lines (no header).

    Every line is kept, repeats included.  The output folder is replaced and
    the written pairs are returned as ``(user_id, item_id)``.
    """
    lines = spark.read.text(source)
    parts = F.split(F.col("value"), "::")
    pairs = lines.select(F.get(parts, 0).alias("user_id"), F.get(parts, 1).alias("item_id"))
    pairs.write.mode("overwrite").option("header", "false").csv(dest)
    return spark.read.schema("user_id bigint, item_id bigint").csv(dest)


def parse_rating_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``user_id``, ``item_id``, ``rating`` and ``time`` to ``user::item::rating::time`` lines.

    A line counts if it has exactly four fields, the first two whole numbers and the
    third a finite number; on all others the four are NULL.
    """
    parts = F.split(F.col(value), "::")
    whole = lambda n: F.when(F.get(parts, n).rlike(r"^[+-]?[0-9]+\z"), F.get(parts, n).try_cast("bigint"))
    number = F.when(F.get(parts, 2).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), F.get(parts, 2).try_cast("double"))
    fields = F.struct(whole(0).alias("user_id"), whole(1).alias("item_id"), number.alias("rating"), F.get(parts, 3).alias("time"))
    good = (F.size(parts) == 4) & fields["user_id"].isNotNull() & fields["item_id"].isNotNull() & (F.abs(fields["rating"]) < float("inf"))
    return lines.withColumn("_fields", F.when(good, fields)).select(*lines.columns, "_fields.*")


def read_delimited(
    spark: SparkSession, path: str | Sequence[str], schema: str | dict[str, str], sep: str = ",", header: bool = False, on_error: str = "fail"
) -> DataFrame:
    """Typed delimited text, with fields quoted as spreadsheets do.

    ``schema`` lists the columns in order, or gives types by header name; columns it
    doesn't name are strings.  ``on_error`` is ``fail`` (stop on a bad line), ``drop`` or
    ``mark``, which adds the text of bad rows as ``bad_record``.  Marked rows may have
    line breaks within quotes, so each file is read by one task.
    """
    modes = {"fail": "FAILFAST", "drop": "DROPMALFORMED", "mark": "PERMISSIVE"}
    if on_error not in modes:
        raise ValueError("on_error must be 'fail', 'drop' or 'mark'")
    paths = path if isinstance(path, str) else list(path)
    reader = spark.read.option("sep", sep).option("header", str(header).lower()).option("escape", '"').option("multiLine", str(on_error == "mark").lower())
    if isinstance(schema, dict):
        schema = ", ".join(f"`{name}` {schema.get(name, 'string')}" for name in reader.csv(paths).columns)
    if on_error == "mark":
        schema += f", {BAD_RECORD} string"
    return reader.schema(schema).option("mode", modes[on_error]).option("columnNameOfCorruptRecord", BAD_RECORD).csv(paths)


def drop_headers(lines: DataFrame, value: str = "value", first_field: str | None = None, contains: Sequence[str] = ()) -> DataFrame:
    """Drop header lines by content, wherever they stand in the files.

    A line is a header if its text before the first space equals
    ``first_field`` or if it contains any of ``contains``.
    """
    v = F.col(value)
    header = F.lit(False)
    if first_field is not None:
        header = header | (F.substring_index(v, " ", 1) == first_field)
    for marker in contains:
        header = header | v.contains(marker)
    return lines.filter(~header)


def read_fixed_width(lines: DataFrame, fields: dict[str, tuple[int, int]], line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Project 0-based ``[start, end)`` character fields of each line, untrimmed."""
    return lines.select(*keep, *[fixed_field(F.col(line), s, e).alias(name) for name, (s, e) in fields.items()])


def valid_readings(df: DataFrame, value: str, quality: str, missing: int = WEATHER_MISSING,
                   codes: Sequence[str] = WEATHER_GOOD_QUALITY) -> DataFrame:
    """Rows whose value is not the missing marker and whose quality code is trusted."""
    return df.filter((F.col(value) != missing) & F.col(quality).isin(*codes))
