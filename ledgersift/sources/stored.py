"""A versioned, merge-on-read Parquet table with upserts, deletes and idempotent commits.

Plain Parquet cannot update rows in place, and rewriting a large table for every load would cost
far more than the load. Each commit therefore writes one directory holding only its changes, and
reads apply them with an anti-join. A directory is visible once its ``_SUCCESS`` marker exists, and
committing a version again overwrites it, so a failed job can simply retry its last version.

Directories are nested by the base-16 digits of their version. Each completed run of 16, 256 or
4,096 versions is compacted into one directory, so reads list and open few directories and no row is
rewritten more than three times. Files are sorted by a hash bucket of one column, so that a lookup
of a few values reads only the Parquet pages that can contain them.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgersift.functions.expressions import named_exprs
from ledgersift.operators.joins import skew_join, union_all
from ledgersift.operators.lineage import is_small
from ledgersift.operators.ranking import sort_with_salt
from ledgersift.sources.filesystem import is_write_complete, list_directory
from ledgersift.sources.tables import write_table

RUN_LENGTH = 16
PARTITION_COLUMNS = ("_era", "_age", "_run", "_load")
N_BUCKETS = 1 << 20
# A lookup that touches more buckets than this would read nearly every page anyway.
MAX_LISTED_BUCKETS = 10_000
PAGE_ROWS = 2_000


@dataclass(frozen=True)
class _Part:
    """The partition directory holding the changes of all versions with the prefix ``digits``."""

    digits: tuple[int, ...] = ()

    @classmethod
    def of(cls, version: int) -> "_Part":
        digits = (version,)
        while len(digits) < len(PARTITION_COLUMNS):
            digits = (*divmod(digits[0], RUN_LENGTH), *digits[1:])
        return cls(digits)

    @property
    def versions(self) -> range:
        run_sizes = [
            RUN_LENGTH**power for power in reversed(range(len(PARTITION_COLUMNS)))
        ]
        first_version = sum(digit * size for digit, size in zip(self.digits, run_sizes))
        return range(first_version, first_version + run_sizes[len(self.digits) - 1])

    @property
    def branch(self) -> str:
        return "".join(
            f"/{column}={digit}"
            for column, digit in zip(PARTITION_COLUMNS, self.digits)
        )

    @property
    def folder(self) -> str:
        return self.branch + "".join(
            f"/{column}=all" for column in PARTITION_COLUMNS[len(self.digits) :]
        )


@dataclass(frozen=True)
class StoredTable:
    """A single-writer versioned table. Without ``keys`` it is an append-only log.

    A commit replaces all stored rows of each key it contains, and a key may have several rows.
    Lookups are fast on the first key column, or on ``filed_by`` for a log. Compacted directories
    are retained as an audit trail until the table's owner expires them.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    filed_by: str | None = None

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((part.versions.start for part in self._parts()), default=-1)

    def read(
        self,
        before: int | None = None,
        where: str = "true",
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current snapshot, or the snapshot just before version ``before``.

        ``where`` is applied before changes are merged, so in a keyed table it may only use keys.
        ``near`` is a data-skipping hint: rows outside the hash buckets of its values may be omitted.
        """
        return self._resolve(before, where, near, lambda df: df)

    def lookup(
        self, wanted: DataFrame, before: int | None = None, where: str = "true"
    ) -> DataFrame:
        """Like ``read``, but semi-joined to ``wanted`` on all of its columns."""
        return self._resolve(
            before,
            where,
            wanted,
            lambda df: skew_join(df, wanted.distinct(), wanted.columns, "left_semi"),
        )

    def versions_between(self, since: int, before: int) -> DataFrame:
        """Return the old and new rows of the keys changed in versions ``[since, before)``."""
        change_parts = self._parts(since, before)
        changed_keys_df = self._scan(change_parts).select(*self.keys).distinct()
        stored_df = self._scan(self._parts(before=since) + change_parts)
        candidates_df = stored_df.where(
            f"NOT _removed AND {self._pages_of(changed_keys_df, stored_df)}"
        )
        return skew_join(
            candidates_df.select(*self._types), changed_keys_df, self.keys, "left_semi"
        )

    def written(self, version: int) -> DataFrame:
        """Return the rows that ``version`` inserted or updated."""
        return (
            self._scan([_Part.of(version)]).where("NOT _removed").select(*self._types)
        )

    def touched_since(self, version: int) -> DataFrame:
        """Return the keys written or deleted from ``version`` onwards, possibly with duplicates."""
        return self._scan(self._parts(version)).select(*self.keys)

    def accumulate(self, version: int, df: DataFrame, **aggregates: str) -> None:
        """Commit, for each key in ``df``, the SQL ``aggregates`` of its stored and new rows."""
        combined_df = union_all([self.lookup(df.select(*self.keys), version), df])
        self.commit(
            version, combined_df.groupBy(*self.keys).agg(*named_exprs(**aggregates))
        )

    def upsert(self, df: DataFrame, replacing: DataFrame | None = None) -> int:
        """Commit the next version and return its number. Intended for idempotent changes."""
        version = self.latest_version() + 1
        self.commit(version, df, replacing)
        return version

    def commit(
        self, version: int, df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Write ``df`` as ``version``; keys in ``replacing`` that have no new row are deleted."""
        if version < self.latest_version():
            raise ValueError(f"{self.path} is already past version {version}")
        changes_df = df.selectExpr("*", "false AS _removed")
        if replacing is not None:
            changes_df = union_all(
                [changes_df, replacing.selectExpr(*self.keys, "true AS _removed")]
            )
        changes_df = changes_df.selectExpr(
            *(
                f"CAST(`{name}` AS {data_type}) AS `{name}`"
                for name, data_type in self._types.items()
            ),
            f"{version}L AS _version",
            "_removed",
            f"{self._bucket} AS _bucket",
        )
        self._write(
            _Part.of(version),
            changes_df.sortWithinPartitions(*self.partition_by, "_bucket"),
        )
        if version >= RUN_LENGTH:
            self._merge_runs(before=version)

    @cached_property
    def _types(self) -> dict[str, str]:
        return {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.schema)
        }

    @property
    def _filing_column(self) -> str | None:
        return self.keys[0] if self.keys else self.filed_by

    @property
    def _bucket(self) -> str:
        if (column := self._filing_column) is None:
            return "0"
        return f"pmod(hash(CAST(`{column}` AS {self._types[column]})), {N_BUCKETS})"

    def _merge_runs(self, before: int) -> None:
        """Compact each completed run of versions that is not yet compacted, shortest runs first."""
        for depth in reversed(range(1, len(PARTITION_COLUMNS))):
            parts = [
                part for part in self._parts(before=before) if len(part.digits) > depth
            ]
            for run in {_Part(part.digits[:depth]) for part in parts}:
                if run.versions.stop <= before:
                    run_parts = [
                        part for part in parts if part.digits[:depth] == run.digits
                    ]
                    compacted_df = self._current(
                        self._scan(run_parts), run_parts, "true"
                    )
                    self._write(
                        run, sort_with_salt(compacted_df, *self.partition_by, "_bucket")
                    )

    def _resolve(
        self,
        before: int | None,
        where: str,
        near: DataFrame | None,
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Filter the stored rows first, then drop those superseded by a later version."""
        parts = self._parts(before=math.inf if before is None else before)
        stored_df = self._scan(parts)
        where = f"({where}) AND {self._pages_of(near, stored_df)}"
        filtered_df = filter_fn(stored_df.where(f"NOT _removed AND {where}"))
        return self._current(filtered_df, parts, where).select(*self._types)

    def _current(self, df: DataFrame, parts: list[_Part], where: str) -> DataFrame:
        if not self.keys or len(parts) < 2:
            return df
        changes_df = (
            self._scan(parts[1:]).where(where).selectExpr(*self.keys, "_version AS _at")
        )
        return skew_join(df, changes_df, self.keys, "left_anti", "_version < _at")

    def _pages_of(self, wanted: DataFrame | None, stored_df: DataFrame) -> str:
        """Return a bucket predicate that lets Parquet skip pages with no match for ``wanted``."""
        if (
            wanted is None
            or self._filing_column not in wanted.columns
            or is_small(stored_df)
        ):
            return "true"
        buckets_df = wanted.selectExpr(self._bucket)
        # The first rows of a large lookup usually show it spans too many buckets, avoiding a full scan.
        sample_df = buckets_df.limit(3 * MAX_LISTED_BUCKETS).distinct()
        if not is_small(wanted) and sample_df.count() > MAX_LISTED_BUCKETS:
            return "true"
        buckets = buckets_df.distinct().take(MAX_LISTED_BUCKETS + 1)
        if len(buckets) > MAX_LISTED_BUCKETS:
            return "true"
        return (
            f"_bucket IN ({', '.join(str(bucket) for (bucket,) in buckets)})"
            if buckets
            else "false"
        )

    def _parts(
        self, since: int = 0, before: float = math.inf, parent: _Part = _Part()
    ) -> list[_Part]:
        """Return the fewest committed parts covering versions ``[since, before)``, in order."""
        names = list_directory(self.spark, self.path + parent.branch)
        parts = []
        partition_values = (name.partition("=")[2] for name in names)
        for digit in sorted(
            int(value) for value in partition_values if value.isdigit()
        ):
            part = _Part((*parent.digits, digit))
            first_version = part.versions[0]
            last_version = part.versions[-1]
            is_in_range = since <= first_version and last_version < before
            if is_in_range and is_write_complete(self.spark, self.path + part.folder):
                parts.append(part)
            elif (
                first_version < last_version
                and since <= last_version
                and first_version < before
            ):
                parts += self._parts(since, before, part)
        return parts

    def _scan(self, parts: list[_Part]) -> DataFrame:
        schema = f"{self.schema}, _version bigint, _removed boolean, _bucket int"
        if not parts:
            return self.spark.range(0).limit(0).to(StructType.fromDDL(schema))
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(self.path + part.folder for part in parts)).drop(
            *PARTITION_COLUMNS
        )

    def _write(self, part: _Part, df: DataFrame) -> None:
        write_options = {"parquet.page.row.count.limit": str(PAGE_ROWS)}
        write_table(df, self.path + part.folder, *self.partition_by, **write_options)
