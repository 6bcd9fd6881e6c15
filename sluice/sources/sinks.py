"""Writers for line-oriented outputs, and readers that invert them exactly.

Every writer replaces its output folder.  Outputs are ordinary part files, one
per task; a header, when asked for, starts every part file so each file
describes itself.  Values are written as they are: no quoting, no trimming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

# Field separator for the single-column CSV writer; a control character that
# never occurs in line text, so each line is written and read whole.
_WHOLE_LINE_SEP = "\u0001"

_PLAIN = {
    "sep": _WHOLE_LINE_SEP,
    "quote": "",
    "escape": "",
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_lines(df: DataFrame, line: Column, path: str, header: str | None = None) -> None:
    """Write one text line per row of ``df``, keeping the row order of ``df``."""
    name = header if header is not None else "value"
    out = df.select(line.alias(name))
    if header is None:
        out.write.mode("overwrite").text(path)
    else:
        out.write.mode("overwrite").options(**_PLAIN).option("header", "true").csv(path)


def read_lines(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Read lines back as ``(value string)``, skipping each part's header."""
    if not header:
        return spark.read.text(path)
    return (
        spark.read.options(**_PLAIN)
        .option("header", "true")
        .schema("value string")
        .csv(path)
        .select(F.coalesce(F.col("value"), F.lit("")).alias("value"))
    )


def write_key_values(
    df: DataFrame, path: str, key: str, value: str, sep: str = "\t", header: str | None = None
) -> None:
    """``key<sep>value`` lines, in the order of ``df``."""
    line = F.concat_ws(sep, F.col(key).cast("string"), F.col(value).cast("string"))
    write_lines(df, line, path, header)


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True) -> None:
    """Delimited text with the column names as header, values unquoted."""
    (
        df.write.mode("overwrite")
        .options(**{**_PLAIN, "sep": sep})
        .option("header", str(header).lower())
        .csv(path)
    )
