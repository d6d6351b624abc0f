"""Read and write CSV extracts: UTF-8, comma-delimited, with a header and quotes escaped as ""."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    struct,
    when,
)

from tallymart.functions.text import clean_text
from tallymart.schema.extracts import PARSE_ERRORS, PARSE_ERRORS_TYPE, Extract, Field
from tallymart.sources.files import Folder
from tallymart.sources.literals import literal_rows

# An explicit line separator stops Spark from rewriting a CRLF inside a quoted value. Files with
# CRLF line endings still read correctly, because the CR is trimmed like any other whitespace.
READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_CORRUPT_RECORD = Field("_ragged_row")
# Disable column pruning, since Spark only checks the field count when it parses every field.
_PERMISSIVE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD.name,
    "columnPruning": "false",
}
# Synthetic line numbers use these low bits for the in-file position, the rest for the file index.
_POSITION_BITS = 42
# Spark and the file system format the scheme prefix of the same URI differently.
_SCHEME = "^[^:/]+:/*"


def read_csv(
    spark: SparkSession,
    path: str,
    extract: Extract,
    include_errors: bool = False,
    one_line: bool = False,
) -> DataFrame:
    """Read an extract, trim its values and cast them to its schema. Fail on a header mismatch.

    A malformed number becomes null, and a row with the wrong number of fields fails the read. With
    ``include_errors``, both are instead reported in the ``PARSE_ERRORS`` column. Set ``one_line``
    if no value spans lines, to skip scanning large files for multiline values.
    """
    file_sizes = {uri: size for uri, size, _ in Folder(spark, path).data_files()}
    present_fields = _present_fields(spark, path, extract)
    reader = spark.read.schema(
        text_schema(
            (*present_fields, _CORRUPT_RECORD) if include_errors else present_fields
        )
    )
    reader = reader.options(
        **READ_OPTIONS | (_PERMISSIVE_OPTIONS if include_errors else {})
    )
    columns = [
        (
            _converted_column(f)
            if f in present_fields
            else _fill_missing_column(f, extract)
        )
        for f in extract.fields
    ]
    columns += [_parse_errors(present_fields)] * include_errors

    def read_files(paths: str | list[str], splittable: bool) -> DataFrame:
        df = reader.csv(paths, multiLine=not splittable)
        if set(extract.key) - {field.name for field in present_fields}:
            df = _with_position(df, sorted(file_sizes))
        # Separate steps let parse error detection reuse the trimmed and cast values.
        df = df.withColumns({f.name: clean_text(f.name) for f in present_fields})
        df = df.withColumns(
            {f"_as_{f.name}": col(f.name).try_cast(f.type) for f in present_fields}
        )
        return df.select(*columns)

    splittable_files = set()
    if not extract.multiline:
        splittable_files = (
            set(file_sizes) if one_line else _find_splittable_files(spark, file_sizes)
        )
    if len(splittable_files) in (0, len(file_sizes)):
        return read_files(path, bool(splittable_files))
    unsplit_files = file_sizes.keys() - splittable_files
    return read_files(_to_literal_paths(splittable_files), True).union(
        read_files(_to_literal_paths(unsplit_files), False)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder in the extracts' CSV dialect, preserving whitespace."""
    df.write.options(**WRITE_OPTIONS).csv(path)


def text_schema(fields: tuple[Field, ...]) -> str:
    """Return an all-string DDL schema, since Spark's reader does not trim inside quotes."""
    return ", ".join(f"{field.name} string" for field in fields)


def cast_field(field: Field) -> Column:
    """Trim a string column and cast it to the field's declared type."""
    return clean_text(field.name).try_cast(field.type).alias(field.name)


def _converted_column(field: Field) -> Column:
    return col(f"_as_{field.name}").alias(field.name)


def _parse_errors(fields: tuple[Field, ...]) -> Column:
    """Build a column listing each row's malformed values, or null if it has none.

    A row with the wrong number of fields is reported in full, with a null column name.
    """
    cast_errors = [
        when(
            isnotnull(f.name) & _converted_column(f).isNull(),
            struct(lit(f.name), col(f.name).alias("bad_value")),
        )
        for f in fields
        if f.type != "string"
    ]
    record_error = array(struct(lit(None), _CORRUPT_RECORD.name)).cast(
        PARSE_ERRORS_TYPE
    )
    errors = when(isnotnull(_CORRUPT_RECORD.name), record_error)
    if cast_errors:
        cast_error_array = array_compact(array(*cast_errors)).cast(PARSE_ERRORS_TYPE)
        errors = errors.when(coalesce(*cast_errors).isNotNull(), cast_error_array)
    return errors.alias(PARSE_ERRORS)


def _find_splittable_files(spark: SparkSession, file_sizes: dict[str, int]) -> set[str]:
    """Return the files that exceed the maximum partition size and have no multiline values.

    Every other file is parsed by a single task, which is safe regardless of its contents.
    """
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    large_files = {
        uri for uri, size in file_sizes.items() if size > max_partition_bytes
    }
    if not large_files:
        return large_files
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    unbalanced_df = spark.read.text(
        _to_literal_paths(large_files), lineSep="\n"
    ).filter(quote_count % 2 == 1)
    multiline_files = {
        name for (name,) in unbalanced_df.select(_file_name()).distinct().collect()
    }
    return {uri for uri in large_files if _without_scheme(uri) not in multiline_files}


def _to_literal_paths(files: set[str]) -> list[str]:
    """Decode file URIs and escape glob characters so Spark treats them as literal paths."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in sorted(files)]


def _file_name() -> Column:
    return regexp_replace("_metadata.file_path", _SCHEME, "")


def _without_scheme(uri: str) -> str:
    return re.sub(_SCHEME, "", uri)


def _present_fields(
    spark: SparkSession, path: str, extract: Extract
) -> tuple[Field, ...]:
    if not any(field.optional for field in extract.fields):
        return extract.fields
    header = "".join(line.value for line in spark.read.text(path).take(1))
    return tuple(f for f in extract.fields if not f.optional or f.name in header)


def _with_position(df: DataFrame, files: list[str]) -> DataFrame:
    """Add a ``_position`` column that orders rows by file name, then by position in the file."""
    offsets = [
        (_without_scheme(uri), index << _POSITION_BITS)
        for index, uri in enumerate(files)
    ]
    schema = {"_file": "string", "_file_start": "bigint"}
    # Safe to broadcast, since Spark already holds the file listing in memory.
    offsets_df = broadcast(
        literal_rows(df.sparkSession, offsets or [(None, 0)], schema)
    )
    row_position = (
        col("_metadata.file_block_start") + monotonically_increasing_id() % 2**33
    )
    positioned_df = df.withColumns({"_file": _file_name(), "_position": row_position})
    return positioned_df.join(offsets_df, "_file", "left").withColumn(
        "_position", col("_file_start") + col("_position")
    )


def _fill_missing_column(field: Field, extract: Extract) -> Column:
    """Fill a missing column with the row position if it is a key column, otherwise with null."""
    value = (
        col("_position") if field.name in extract.key else lit(None).cast(field.type)
    )
    return value.alias(field.name)
