"""A Parquet table that supports upserts by key without a full rewrite."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairprep import storage
from pairprep.operators.joins import prefilter_by_keys, anti_join_keys
from pairprep.operators.logs import latest_per_key

# Part kinds: a full snapshot, inserts of new keys only, or upserts that may replace earlier rows.
ALL, NEW, CHANGED = "all", "new", "changed"
TIER_RATIO = 3

_PART_NAME = re.compile(rf"(\d{{9}})-({ALL}|{NEW}|{CHANGED})(?:-from-(\d+))?")


class _Part(NamedTuple):
    """The output of one write. It supersedes all earlier parts numbered ``first`` or higher."""

    number: int
    kind: str
    first: int
    path: str


def parts_to_merge(sizes: Sequence[int], min_parts: int) -> int:
    """Return how many of the newest parts to compact, given their sizes ordered newest first.

    Picks the longest run in one size tier: its total is at least ``TIER_RATIO`` times its largest
    part. Rows only move into much larger parts, so write amplification is logarithmic.
    """
    runs = enumerate(zip(accumulate(sizes), accumulate(sizes, max)), start=1)
    candidates = (
        count for count, (total, largest) in runs if total >= TIER_RATIO * largest
    )
    return max((count for count in candidates if count >= min_parts), default=0)


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table stored as a folder of numbered parts, one per write.

    Write cost is proportional to the incoming rows; readers deduplicate keys across parts. A part
    is committed once Spark writes its ``_SUCCESS`` marker, so an interrupted write leaves the table
    unchanged. The current version of a key has the greatest ``newest`` column values, with ties
    broken by the later write.

    Parts are compacted once ``merge_parts`` of them accumulate in one size tier. A base snapshot
    from ``replace`` is only rewritten when the deltas reach both its size and ``min_fold_bytes``.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...]
    newest: tuple[str, ...] = ()
    merge_parts: int = 8
    min_fold_bytes: int = 64 << 20

    def exists(self) -> bool:
        return bool(self._live_parts())

    def read(self) -> DataFrame:
        """Return the current version of every key."""
        return self._resolved(self._live_parts())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must be unique by key."""
        self._write(df, ALL)

    def insert_new(
        self, df: DataFrame, finish: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Insert rows whose key is not yet in the table. Reading these parts needs no shuffle.

        ``finish`` applies any expensive transform to the new rows only, and must preserve keys.
        Existing keys outside the incoming key range are pruned, so increasing ids scan no history.
        """
        key = list(self.key)
        existing_keys = self._scan(self._live_parts()).select(key)
        key_ranges = (
            df.select(key)
            .to(existing_keys.schema)
            .select([F.struct(F.min(name), F.max(name)) for name in key])
        )
        for name, bounds in zip(key, key_ranges.first()):
            existing_keys = existing_keys.where(F.col(name).between(*bounds))
        existing_keys = prefilter_by_keys(existing_keys, df, key)
        self._write(
            finish(df.dropDuplicates(key).join(existing_keys, key, "left_anti")), NEW
        )
        self._merge_if_due()

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key."""
        self._write(df, CHANGED)
        self._merge_if_due()

    def fold(self) -> None:
        """Compact the whole table into one part."""
        self.replace(self.read())

    def obsolete_parts(self, older_than: int = 0) -> list[str]:
        """List the parts that were superseded or abandoned at least ``older_than`` writes ago."""
        parts = self._parts()
        old_parts = [
            part for part in parts if part.number <= parts[-1].number - older_than
        ]
        live = self._live_among(old_parts)
        return [
            part.path
            for part in old_parts
            if live and part < live[0] and part not in live
        ]

    def expire(self, older_than: int) -> list[str]:
        """Delete the ``obsolete_parts`` written by this run, and return those from earlier runs.

        A reader is safe if it finishes within ``older_than`` writes, including compactions.
        """
        obsolete = self.obsolete_parts(older_than)
        return [
            path for path in obsolete if not storage.remove_if_owned(self.spark, path)
        ]

    def _resolved(self, parts: list[_Part]) -> DataFrame:
        base = self._scan([part for part in parts if part.kind != CHANGED])
        upsert_parts = [part for part in parts if part.kind == CHANGED]
        if not upsert_parts:
            return base
        key = list(self.key)
        upserts = self._scan(upsert_parts)
        versions = upserts.withColumn(
            "written", F.substring_index("_metadata.file_path", "/", -2)
        )
        if upsert_parts == parts:
            return latest_per_key(versions, key, [*self.newest, "written"]).select(
                upserts.columns
            )
        if self.newest:
            matched = prefilter_by_keys(base, upserts, key).join(
                upserts, key, "left_semi"
            )
            versions = versions.unionByName(matched.withColumn("written", F.lit("")))
        latest = latest_per_key(versions, key, [*self.newest, "written"]).drop(
            "written"
        )
        return anti_join_keys(base, upserts, key).unionByName(latest)

    def _merge_if_due(self) -> None:
        sizes = {
            part: storage.folder_bytes(self.spark, part.path)
            for part in self._live_parts()
        }
        deltas = {part: size for part, size in sizes.items() if part.kind != ALL}
        base_bytes = sum(sizes.values()) - sum(deltas.values())
        if base_bytes and sum(deltas.values()) >= max(base_bytes, self.min_fold_bytes):
            self.fold()
        elif tier := list(deltas)[
            : parts_to_merge(list(deltas.values()), self.merge_parts)
        ]:
            kind = NEW if all(part.kind == NEW for part in tier) else CHANGED
            self._write(
                self._resolved(tier).hint("rebalance"), f"{kind}-from-{tier[-1].first}"
            )

    def _parts(self) -> list[_Part]:
        def parse_part(match: re.Match) -> _Part:
            first = 0 if match[2] == ALL else int(match[3] or match[1])
            return _Part(
                int(match[1]), match[2], first, storage.join_path(self.path, match[0])
            )

        matches = map(
            _PART_NAME.fullmatch, storage.list_child_names(self.spark, self.path)
        )
        return [parse_part(match) for match in matches if match]

    def _live_among(self, parts: list[_Part]) -> list[_Part]:
        """Return the committed parts that have not been superseded, newest first."""
        live = []
        for part in reversed(parts):
            is_current = not live or part.number < live[-1].first
            if is_current and storage.exists(
                self.spark, storage.join_path(part.path, "_SUCCESS")
            ):
                live.append(part)
        return live

    def _live_parts(self) -> list[_Part]:
        return self._live_among(self._parts())

    def _scan(self, parts: list[_Part]) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(*(part.path for part in parts))
        return df if parts else df.limit(0)

    def _write(self, df: DataFrame, suffix: str) -> None:
        number = 1 + max((part.number for part in self._parts()), default=0)
        path = storage.join_path(self.path, f"{number:09d}-{suffix}")
        storage.write_owned_table(df.to(self._scan([]).schema), path)
