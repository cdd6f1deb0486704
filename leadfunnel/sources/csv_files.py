"""Strict parsing of CSV deliveries, with a status for every input line.

Spark's CSV source silently drops empty lines, repairs malformed quotes and parses dates and numbers leniently.
A load must report the outcome of each line, so the files are read as text, split by Spark's CSV parser and then
validated field by field against the table's schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DataType, DateType, DecimalType, LongType

from leadfunnel.functions.constraints import (
    ConstraintRule,
    rejection_reason,
    build_constraint_rules,
)
from leadfunnel.schema import TableSpec
from leadfunnel.sources.folders import Folder

SKIPPED = "skipped"
INVALID = "invalid"
VALID = "valid"

# Matches a quoted field with doubled inner quotes, or an unquoted field without quotes or commas.
# Possessive quantifiers prevent backtracking.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
_QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# An archived line containing a line break is written URL-encoded with this prefix, so that it stays a single line.
_ENCODED_LINE_PREFIX = "\x1eencoded:"
# Restored files are partitioned by URL-encoded original file name, substituting the characters that paths would escape.
_ARCHIVED_AS = "archived_as"
_IN_URLS = "%+*"
_IN_PATHS = "~!@"

# Required format of a non-empty field, by data type.
_TYPE_PATTERNS = {
    DateType: r"(?!0000)\d{4}-\d\d-\d\d",
    DecimalType: r"[+-]?(?:\d++\.?\d*+|\.\d++)",
    LongType: r"[+-]?\d++",
    ByteType: r"[+-]?\d++",
}


def read_delivery(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Parse the CSV file at `path`, or all files under it recursively. See `parse_lines` for the output columns.

    `file` holds each line's source path, or its original file name if it was restored by `unpack_delivery`.
    """
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    value = F.col("value")
    file = F.col("file")
    encoded_file_name = F.regexp_extract(file, f"/{_ARCHIVED_AS}=name-([^/]*)/", 1)
    lines = text_df.withColumn("file", F.col("_metadata.file_path")).select(
        F.when(
            file.contains(f"/{_ARCHIVED_AS}=name-"),
            F.url_decode(F.translate(encoded_file_name, _IN_PATHS, _IN_URLS)),
        )
        .otherwise(file)
        .alias("file"),
        F.coalesce(
            F.when(
                value.startswith(_ENCODED_LINE_PREFIX),
                F.try_url_decode(F.substr(value, F.lit(len(_ENCODED_LINE_PREFIX) + 1))),
            ),
            F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)),
            value,
        ).alias("line_text"),
    )
    return parse_lines(lines, spec)


def parse_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse `line_text` into the table's typed columns, adding a `status` and, for invalid lines, a `reason`.

    Empty lines and headers are marked as skipped, and leading byte order marks are stripped, anywhere in the file.
    """
    lines = lines.withColumn("line_text", F.ltrim("line_text", F.lit("\ufeff")))
    line, col_names = F.col("line_text"), spec.columns
    is_header = line.rlike(rf'(?i)\A("?){col_names[0]}\1(?:,|\z)')
    syntax_status = (
        F.when((line == "") | is_header, SKIPPED)
        .when(
            _matches_fully(
                line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(col_names) - 1}}}"
            ),
            VALID,
        )
        .when(
            _matches_fully(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"),
            "line:field_count",
        )
        .otherwise("line:quoting")
    )
    string_schema = ", ".join(f"{name}_text STRING" for name in col_names)
    fields = F.from_csv(
        F.when(F.col("shape") == VALID, line), string_schema, _QUOTE_ESCAPE_OPTIONS
    )
    raw_cols = {name: F.col(f"{name}_text") for name in col_names}

    rules = [
        ConstraintRule(name, "format", raw_cols[name].isNotNull() & F.isnull(name))
        for name in _get_pattern_columns(spec)
    ]
    rules += build_constraint_rules(spec, raw_cols)
    reason = F.when(F.col("shape") == VALID, rejection_reason(rules)).otherwise(
        F.nullif("shape", F.lit(SKIPPED))
    )
    return (
        lines.withColumn("shape", syntax_status)
        .select("*", F.inline(F.array(fields)))
        .withColumns(
            {
                name: _try_cast_field(raw_cols[name], data_type)
                for name, data_type in spec.types.items()
            }
        )
        .withColumn("reason", reason)
        .selectExpr(
            *lines.columns,
            f"if(reason IS NULL, shape, '{INVALID}') AS status",
            "reason",
            *col_names,
        )
    )


def unpack_delivery(lines: DataFrame, folder: Folder, name: str) -> str:
    """Restore a delivery that was archived as rows of `file_name` and `line_text`, and return its location.

    Lines are written without a shuffle, so a large file is restored as several part files. `read_delivery` recovers
    every line exactly as it was archived.
    """
    line = F.col("line_text")
    encoded_line = F.concat(F.lit(_ENCODED_LINE_PREFIX), F.url_encode(line))
    restored_df = lines.select(
        F.concat(
            F.lit("name-"), F.translate(F.url_encode("file_name"), _IN_URLS, _IN_PATHS)
        ).alias(_ARCHIVED_AS),
        F.when(line.rlike("[\r\n\x1e]"), encoded_line).otherwise(line).alias("line"),
    )
    folder.save(name, restored_df.write.format("text").partitionBy(_ARCHIVED_AS))
    return folder.location(name)


def _get_pattern_columns(spec: TableSpec) -> list[str]:
    return [
        name
        for name, data_type in spec.types.items()
        if type(data_type) in _TYPE_PATTERNS
    ]


def _matches_fully(col: Column, pattern: str) -> Column:
    return col.rlike(rf"\A{pattern}\z")


def _try_cast_field(raw_col: Column, data_type: DataType) -> Column:
    """Cast a raw field to `data_type`, returning null if it is empty, malformed or out of range."""
    pattern = _TYPE_PATTERNS.get(type(data_type))
    return (
        F.when(_matches_fully(raw_col, pattern), raw_col.try_cast(data_type))
        if pattern
        else raw_col
    )
