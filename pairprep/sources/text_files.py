"""Read folders of text files while tracking the source file of each record."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairprep import storage
from pairprep.session import task_count

EMPTY, OTHER_TYPE = "empty", "other_type"

_MIN_BYTES_PER_TASK = 4 << 20
_MAX_BYTES_PER_TASK = 64 << 20
_SCHEME_AND_AUTHORITY = "^[^/]*:(?://[^/]*)?"


def _file_number() -> Column:
    """Hash the file path into an id that is cheaper than ``file_id`` to compute per line."""
    return F.xxhash64("_metadata.file_path").alias("file")


class TextFolder:
    """A reader for UTF-8 files with a given extension, matched case-insensitively.

    ``path`` is a single file or a folder to search recursively. ``file_name`` is the path relative
    to the folder. ``file_id`` is the numeric stem of a top-level file such as ``17.json``, and
    otherwise a hash of the relative path.
    """

    def __init__(self, spark: SparkSession, path: str, extension: str):
        self._spark = spark
        self._path = str(path)
        self._extension = extension
        self._files = spark.read.load(
            self._path, "binaryFile", recursiveFileLookup=True
        )
        root = re.sub(
            _SCHEME_AND_AUTHORITY, "", storage.qualify_path(spark, self._path)
        )
        glob_prefix = re.split(r"[*?\[{]", root)[0]
        base_path = f"{root}/" if storage.is_folder(spark, self._path) else glob_prefix
        self._root_pattern = (
            f"{_SCHEME_AND_AUTHORITY}(?:[^/]*/){{{base_path.count('/')}}}"
        )

    def _identified(self, uri_col: str) -> list[Column]:
        encoded_path = F.regexp_replace(uri_col, self._root_pattern, "")
        # A plus sign is literal in a URI path, so keep it from being decoded as a space.
        name = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
        numeric_stem = F.regexp_extract(
            name, rf"\A(0|-?[1-9][0-9]*)\.{self._extension}\z", 1
        )
        file_id = F.coalesce(numeric_stem.try_cast("bigint"), F.xxhash64(name))
        return [file_id.alias("file_id"), name.alias("file_name")]

    def _is_wanted(self, uri_col: str = "_metadata.file_path") -> Column:
        return F.col(uri_col).rlike(rf"(?i)\.{self._extension}\z")

    def _larger(self, files: DataFrame, size: int) -> DataFrame:
        return files.where(self._is_wanted() & (F.col("_metadata.file_size") > size))

    @property
    def bytes_per_task(self) -> int:
        """The target input size per task; larger files are worth splitting."""
        avg_bytes = storage.listed_bytes(self._files) // task_count(self._spark)
        return min(max(avg_bytes, _MIN_BYTES_PER_TASK), _MAX_BYTES_PER_TASK)

    def bodies(self, max_bytes: int | None = None) -> DataFrame:
        """Return ``(file_id, file_name, body)`` for each non-empty file up to ``max_bytes``."""
        files = (
            self._files
            if max_bytes is None
            else self._files.where(f"length <= {max_bytes}")
        )
        body = F.col("content").cast("string").alias("body")
        return files.where(self._is_wanted()).select(
            *self._identified("_metadata.file_path"), body
        )

    def other_files(self) -> DataFrame:
        """Return ``(file_id, file_name)`` for files with a different extension."""
        others = storage.listed_files(self._files).where(~self._is_wanted("file_path"))
        return others.select(*self._identified("file_path"))

    def unread_files(self, loaded: DataFrame) -> DataFrame:
        """Return ``(file_id, file_name, reason)`` for files whose name is not in ``loaded``.

        These are files with a different extension, and zero-byte files, which Spark never opens.
        """
        reason = (
            F.when(self._is_wanted("file_path"), EMPTY)
            .otherwise(OTHER_TYPE)
            .alias("reason")
        )
        listing = storage.listed_files(self._files).select(
            *self._identified("file_path"), reason
        )
        skipped = listing.join(loaded.select("file_name"), "file_name", "left_anti")
        return skipped.select(listing.columns)

    def has_files_over(self, size: int) -> bool:
        total_exceeds_size = storage.listed_bytes(self._files) > size
        return total_exceeds_size and not self._larger(self._files, size).isEmpty()

    def files_over(self, size: int) -> DataFrame:
        """Return ``(file, file_id, file_name)`` for files over ``size``, without opening them."""
        return self._larger(self._files, size).select(
            _file_number(), *self._identified("_metadata.file_path")
        )

    def lines_of_files_over(self, size: int) -> DataFrame:
        """Read files over ``size`` as parallel splits, with LF as the only line separator.

        Returns ``(file, file_size, block, line)``; each task reads its splits whole and in order.
        """
        lines = self._spark.read.text(
            self._path, lineSep="\n", recursiveFileLookup=True
        )
        return self._larger(lines, size).select(
            _file_number(),
            "_metadata.file_size",
            F.col("_metadata.file_block_start").alias("block"),
            F.col("value").alias("line"),
        )
