"""Read Parquet or CSV extracts and change feeds from the landing zone."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymart.functions.text import clean_text
from tallymart.schema.extracts import Extract, Field
from tallymart.session import apply_defaults
from tallymart.sources import csv
from tallymart.sources.files import Folder

BYTES_PER_BATCH = 32 * 2**30


class Landing:
    """Reads ``<folder>/<extract>.parquet`` or ``<folder>/<extract>.csv``, each a file or a folder.

    ``paths`` overrides the location of individual extracts. Strings are trimmed and blanks become
    null. Set ``one_line`` if only the reviews CSV has multiline values. Large files and streamed
    files are then split across tasks without first being scanned for multiline values.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        paths: Mapping[str, str] | None = None,
        one_line: bool = False,
    ):
        apply_defaults(spark)
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.paths = dict(paths or {})
        self.one_line = one_line

    def path(self, extract: Extract) -> str:
        if extract.name in self.paths:
            return self.paths[extract.name].rstrip("/")
        for suffix in ("parquet", "csv"):
            candidate = self.folder / f"{extract.name}.{suffix}"
            if candidate.exists():
                return candidate.path
        raise FileNotFoundError(
            f"{self.folder.path} has no {extract.name}.parquet or .csv"
        )

    def fingerprint(self, extract: Extract) -> str:
        """Hash an extract's file URIs, sizes and modification times for change detection."""
        listing = Folder(self.spark, self.path(extract)).data_files()
        return hashlib.sha256(repr(listing).encode()).hexdigest()

    def read(self, extract: Extract, flaws: bool = False) -> DataFrame:
        """Read an extract. With ``flaws``, CSV rows include a column listing their parse errors."""
        return self._read(extract, extract.fields, flaws)

    def read_for_parsing(self, extract: Extract) -> DataFrame:
        """Read an extract, skipping the trim for Parquet columns ``parse`` accepts untrimmed."""
        return self._read(
            extract, [field for field in extract.fields if not field.holds], False
        )

    def stream(
        self, extract: Extract, bytes_per_batch: int = BYTES_PER_BATCH
    ) -> DataFrame:
        """Stream an extract's files as they arrive, in size-limited micro-batches."""
        parent, _, name = self.path(extract).rpartition("/")
        # The file stream source rejects a single file path but accepts a glob that matches it.
        pattern = f"{parent or '.'}/{{{name}}}"
        reader = self.spark.readStream.option("maxBytesPerTrigger", bytes_per_batch)
        # Copied files keep their original modification time, so never skip a file due to its age.
        reader = reader.option("maxFileAge", "36500d")
        if name.endswith(".parquet"):
            return _trim_text_columns(
                reader.schema(extract.schema).parquet(pattern), extract.fields
            )
        reader = reader.schema(csv.text_schema(extract.fields))
        multiline = extract.multiline or not self.one_line
        raw_df = reader.options(**csv.READ_OPTIONS, multiLine=multiline).csv(pattern)
        return raw_df.select(*[csv.cast_field(field) for field in extract.fields])

    def _read(
        self, extract: Extract, trim_fields: Sequence[Field], flaws: bool
    ) -> DataFrame:
        path = self.path(extract)
        if path.endswith(".parquet"):
            return _trim_text_columns(
                self.spark.read.schema(extract.schema).parquet(path), trim_fields
            )
        return csv.read_csv(self.spark, path, extract, flaws, self.one_line)


def _trim_text_columns(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    string_columns = [field.name for field in fields if field.type == "string"]
    return df.withColumns({name: clean_text(name) for name in string_columns})
