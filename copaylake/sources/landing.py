"""The landing zone, where every feed arrives as CSV with a header."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from copaylake.functions.names import quoted
from copaylake.sources import filesystem
from copaylake.sources.schemas import FEED_SCHEMAS, get_declared_types
from copaylake.sources.stores import Store

log = logging.getLogger(__name__)

# RFC 4180: embedded quotes are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_ROWS_PER_PARTITION = 250_000
# An unsplittable file above this size takes a single task minutes to parse.
_LARGE_FILE_BYTES = 2**30


@dataclass(frozen=True)
class Landing(Store):
    """Feeds at ``root/<name>.csv``, each a single file or a folder of part files.

    Multiline CSV files aren't splittable, so large feeds should be delivered as many part files.
    If no values contain line breaks, set ``multi_line=False`` to let Spark split large files.
    ``infer_types`` infers the schema instead of using the declared one, at the cost of an extra pass.
    All part files of a feed must use the same line ending; line breaks within values are preserved.
    """

    root: str
    multi_line: bool = True
    infer_types: bool = False

    @classmethod
    def first_existing(
        cls, spark: SparkSession, candidates: Sequence[str], **options: bool
    ) -> "Landing":
        """Return a store for the first candidate folder that exists."""
        for folder in candidates:
            if filesystem.exists(spark, folder):
                return cls(spark, folder, **options)
        raise FileNotFoundError(
            f"None of the landing folders exists: {', '.join(candidates)}"
        )

    def address(self, name: str) -> str:
        return filesystem.join(self.root, f"{name}.csv")

    def exists(self, name: str) -> bool:
        return filesystem.exists(self.spark, self.address(name))

    def read_text(self, name: str) -> DataFrame:
        """Read the feed with all columns as strings, taking column names from the header."""
        return self._reader_for(name).csv(self.address(name))

    def read(self, name: str) -> DataFrame:
        """Read the feed with typed columns. Empty fields become null, and a malformed row fails the job.

        Types are matched by column name, so a feed may reorder, omit or add columns. Undeclared columns
        are read as strings.
        """
        reader = self._reader_for(name)
        if self.infer_types or name not in FEED_SCHEMAS:
            return reader.csv(self.address(name), inferSchema=True)
        declared_types = get_declared_types(name)
        header = reader.csv(self.address(name)).columns
        fields = [
            f"{quoted(column)} {declared_types.get(column.lower(), 'string')}"
            for column in header
        ]
        return reader.csv(self.address(name), schema=", ".join(fields))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_PARTITION).csv(
            self.address(name),
            mode="overwrite",
            timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        )
        return self._reader("\n").csv(self.address(name), schema=df.schema)

    def _reader_for(self, name: str) -> DataFrameReader:
        """Build a reader for the feed, detecting the line separator from the header in multiline mode.

        Without an explicit separator, Spark also normalizes line endings inside values.
        """
        path = self.address(name)
        if not self.multi_line:
            return self._reader(None)
        header = (
            self.spark.read.text(path, lineSep="\n")
            .select(F.regexp_extract("value", r"\r.?", 0))
            .head()
        )
        if filesystem.mean_file_size(self.spark, path) > _LARGE_FILE_BYTES:
            log.warning(
                "%s has large files that can't be split; send it in parts, or as single lines",
                path,
            )
        return self._reader(
            {"": "\n", "\r": "\r\n"}.get(header[0] if header else "", "\r")
        )

    def _reader(self, line_sep: str | None) -> DataFrameReader:
        reader = self.spark.read.options(
            **_CSV_OPTIONS,
            multiLine=self.multi_line,
            mode="FAILFAST",
            enforceSchema=False,
        )
        return reader.option("lineSep", line_sep) if line_sep else reader
