"""Published tables: plain Spark output directories, committed through a small version file.

    <location>/<table>/_versions/00000002.json   lists the directories in this table version
    <location>/<table>/rows-<id>/part-*          immutable data files

Each write goes to a new directory and becomes visible only once its version file exists. Readers
therefore never see a partial write, an interrupted job leaves the previous version intact, and a
rerun replaces the contents without deleting anything. A job that writes a table repeatedly, such as
a stream, deletes the directories it wrote itself once they are a few versions out of date. Each
table supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from matinee.operators.joins import (
    cluster_by_key,
    key_range_predicate,
    null_safe_semi_join,
    null_safe_anti_join,
)
from matinee.operators.reshape import prefix_columns, prepend_literal_columns, union_all
from matinee.session import run_in_parallel
from matinee.sources.files import Location, UniqueFolder
from matinee.sources.scratch import COMPACT_CODEC, new_scratch_path

# An upsert writes only its changes, as a patch. Above MAX_PATCHES, the patches are compacted into
# one, or merged into the base table once they reach REWRITE_THRESHOLD of its size.
MAX_PATCHES = 6
REWRITE_THRESHOLD = 0.25
# Above this many appended directories, the most recent ones are compacted.
MAX_FOLDERS = 16
# Number of versions retained for readers that lag behind a running job.
RETAINED_VERSIONS = 3

_FORMAT_OPTIONS = {
    "parquet": {"compression": COMPACT_CODEC},
    "json": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


@dataclass(frozen=True)
class _Version:
    """Version metadata: base `folders`, plus `patches` whose "rows" replace all rows matching their "keys"."""

    schema: dict
    file_format: str
    partition_by: list[str]
    folders: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    patches: list[dict[str, str]] = field(default_factory=list)
    tags: dict[str, Any] = field(default_factory=dict)

    def all_folders(self) -> set[str]:
        return {
            *self.folders,
            *(folder for patch in self.patches for folder in patch.values()),
        }


class Table:
    """A published table. Tags are committed together with the data, so jobs use them to track progress."""

    def __init__(self, location: Location):
        self.location = location
        self._written: list[UniqueFolder] = []
        self._committed: deque[_Version] = deque(maxlen=RETAINED_VERSIONS)

    def exists(self) -> bool:
        return self._latest_number() > 0

    def tags(self) -> dict[str, Any]:
        return self._current().tags if self.exists() else {}

    def read(self) -> DataFrame:
        """Return a snapshot of the current version; later writes do not affect it."""
        return self._read(self._current())

    def matching(self, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose key appears in the materialized `keys_df`, using null-safe equality.

        Upserts cluster rows by key, so only data near those keys is scanned.
        """
        return null_safe_semi_join(
            self._read(self._current(), key_range_predicate(keys_df, key[0])),
            keys_df,
            key,
        )

    def export(self, path: str) -> None:
        """Write the current rows to the new directory `path`, as a plain dataset that any tool can read."""
        version = self._current()
        _save(self._read(version), path, version)

    def replace(
        self,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        tags: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Overwrite the table with `rows`."""
        version = _Version(rows.schema.jsonValue(), file_format, list(partition_by))
        version = replace(version, folders=[self._write(rows, version)])
        self._commit(version, tags)
        return self._read(version)

    def append(self, rows: DataFrame, *, tags: Mapping[str, Any] | None = None) -> None:
        """Append `rows` to a table that is neither partitioned nor an upsert target."""
        version = (
            self._current()
            if self.exists()
            else _Version(rows.schema.jsonValue(), "parquet", [])
        )
        if version.patches or version.partition_by:
            raise ValueError(f"{self.location.path} takes upserts, not appends")
        version = replace(
            version, folders=[*version.folders, self._write(rows, version)]
        )
        self._commit(
            (
                self._merge_folders(version)
                if len(version.folders) > MAX_FOLDERS
                else version
            ),
            tags,
        )

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        *,
        also_remove: DataFrame | None = None,
        partition_by: Sequence[str] = (),
        tags: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Upsert `rows`, replacing all existing rows with the same key under null-safe equality.

        `also_remove` contains keys to delete even if they have no replacement rows.
        `partition_by` applies only when this call creates the table.
        """
        if not self.exists():
            rows = rows if partition_by else cluster_by_key(rows, *key)
            return self.replace(rows, partition_by=partition_by, tags=tags)
        version = self._current()
        if version.patches and version.key != list(key):
            raise ValueError(f"{self.location.path} is upserted by {version.key}")
        rows_folder = keys_folder = self._write(rows, version, key)
        if also_remove is not None:
            keys_folder = self._write_keys(
                [self._scan(version, rows_folder), also_remove], key, version
            )
        patches = [*version.patches, {"rows": rows_folder, "keys": keys_folder}]
        version = replace(version, key=list(key), patches=patches)
        if len(patches) > MAX_PATCHES:
            version = self._fold_patches(version)
        self._commit(version, tags)
        return self._read(version)

    def folders(self) -> list[str]:
        """Return the current version's directories. After an upsert, some contain superseded rows."""
        return [
            (self.location / name).path
            for name in sorted(self._current().all_folders())
        ]

    def stale_folders(self) -> list[str]:
        """Return the directories the current version does not reference, for the owner's retention policy.

        Recent ones may still be in use by a running reader or writer, so delete them only by age.
        """
        data_folders = [
            name for name in self.location.names() if name.startswith("rows-")
        ]
        active_folders = self._current().all_folders() if self.exists() else set()
        return [
            (self.location / name).path
            for name in data_folders
            if name not in active_folders
        ]

    def _read(self, version: _Version, key_filter: Column | str = "true") -> DataFrame:
        """Read the rows matching `key_filter`, applying any number of patches with two joins."""
        base_df = self._scan(version, *version.folders).filter(key_filter)
        if not version.patches:
            return base_df
        keys_df = self._scan(
            version, *(patch["keys"] for patch in version.patches)
        ).filter(key_filter)
        return null_safe_anti_join(base_df, keys_df, version.key).unionByName(
            self._patch_rows(version, key_filter)
        )

    def _patch_rows(
        self, version: _Version, key_filter: Column | str = "true"
    ) -> DataFrame:
        """Return each key's rows from the latest patch that contains the key."""
        rows_df, keys_df = (
            union_all(
                prepend_literal_columns(
                    self._scan(version, patch[part]).filter(key_filter),
                    patch_no=patch_no,
                )
                for patch_no, patch in enumerate(version.patches)
            )
            for part in ("rows", "keys")
        )
        latest_df = keys_df.groupBy(*version.key).agg(
            F.max("patch_no").alias("patch_no")
        )
        # Use an inner join, because Spark would repeat a semi join for each branch of the union.
        join_conditions = [
            col(name).eqNullSafe(col(f"latest_{name}")) for name in latest_df.columns
        ]
        return rows_df.join(
            prefix_columns(latest_df, "latest"), join_conditions
        ).select(*rows_df.columns[1:])

    def _scan(self, version: _Version, *folders: str) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        df = self.location.spark.read.load(
            [(self.location / folder).path for folder in folders],
            format=version.file_format,
            schema=schema,
            **_FORMAT_OPTIONS[version.file_format],
        )
        return df.select(*schema.names) if version.partition_by else df

    def _write(
        self, rows: DataFrame, version: _Version, key: Sequence[str] = ()
    ) -> str:
        folder = UniqueFolder(self.location, "rows")
        self._written.append(folder)
        _save(
            cluster_by_key(rows, *key) if key and not version.partition_by else rows,
            folder.path,
            version,
        )
        return folder.name

    def _write_keys(
        self, dfs: list[DataFrame], key: Sequence[str], version: _Version
    ) -> str:
        keys_df = union_all(df.select(*key) for df in dfs).distinct()
        return self._write(keys_df, replace(version, partition_by=[]))

    def _fold_patches(self, version: _Version) -> _Version:
        patch_bytes = sum(
            (self.location / patch["rows"]).size() for patch in version.patches
        )
        if patch_bytes >= REWRITE_THRESHOLD * sum(
            (self.location / name).size() for name in version.folders
        ):
            base_folder = self._write(self._read(version), version, version.key)
            return replace(version, folders=[base_folder], patches=[])
        rows_folder = self._write(self._patch_rows(version), version, version.key)
        key_dfs = [self._scan(version, patch["keys"]) for patch in version.patches]
        compacted_patch = {
            "rows": rows_folder,
            "keys": self._write_keys(key_dfs, version.key, version),
        }
        return replace(version, patches=[compacted_patch])

    def _merge_folders(self, version: _Version) -> _Version:
        """Compact from the first directory no larger than all later ones combined, to limit write amplification."""
        sizes = [(self.location / name).size() for name in version.folders]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        compacted_folder = self._write(
            self._scan(version, *version.folders[start:]), version
        )
        return replace(version, folders=[*version.folders[:start], compacted_folder])

    def _commit(self, version: _Version, tags: Mapping[str, Any] | None) -> None:
        version = replace(version, tags={**version.tags, **(tags or {})})
        self._version_file(self._latest_number() + 1).create_text(
            json.dumps(asdict(version))
        )
        self._committed.append(version)
        retained_folders = set().union(
            *(recent.all_folders() for recent in self._committed)
        )
        for folder in [
            folder for folder in self._written if folder.name not in retained_folders
        ]:
            self._written.remove(folder)
            folder.remove()

    def _current(self) -> _Version:
        version_number = self._latest_number()
        if version_number == 0:
            raise FileNotFoundError(
                f"no table has been published at {self.location.path}"
            )
        return _Version(**json.loads(self._version_file(version_number).read_text()))

    def _latest_number(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version_number, step = 0, 1
        while step:
            if self._version_file(version_number + step).exists():
                version_number = version_number + step
                step = step * 2
            else:
                step //= 2
        return version_number

    def _version_file(self, version_number: int) -> Location:
        return self.location / f"_versions/{version_number:08d}.json"


def _save(rows: DataFrame, path: str, version: _Version) -> None:
    if version.partition_by:
        rows = rows.hint("rebalance", *version.partition_by)
    options = _FORMAT_OPTIONS[version.file_format]
    rows.write.save(
        path,
        format=version.file_format,
        partitionBy=version.partition_by or None,
        **options,
    )


class Store:
    """The tables under one output location, or in scratch space if none is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.location = Location(spark, path or new_scratch_path(spark, "output"))

    def __getitem__(self, name: str) -> Table:
        return Table(self.location / name)

    def publish(self, **tables: DataFrame) -> list[DataFrame]:
        """Overwrite the named tables in parallel and return the stored results in argument order."""
        write_tasks = [partial(self[name].replace, df) for name, df in tables.items()]
        return run_in_parallel(self.location.spark, *write_tasks)
