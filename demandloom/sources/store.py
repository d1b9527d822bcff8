"""Result tables with atomic commits, so an interrupted job can safely be rerun.

Spark's overwrite mode deletes before it writes, so a failure in between loses the table. Here,
every write goes to a new subfolder and is then published by a small commit file that lists the
subfolders making up the table::

    cleaned/commits/0000000002.json
    cleaned/v1-5f0c2a9e/part-00000-....csv     superseded, no longer referenced
    cleaned/v2-91be07d4/part-00000-....csv

This module never deletes files; ``obsolete_folders`` lists what the storage owner can clean up.
Each table supports only one writer at a time.
"""

from __future__ import annotations

import fnmatch
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import TypeVar

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from demandloom.concurrency import run_concurrently
from demandloom.sources.folders import Folder
from demandloom.sources.patches import build_patch, apply_patches, patch_schema

_PART_COLUMN = "part"
_BASE_PART = "all"
# Number of appended parts in one tier that triggers compaction into one part of the next tier.
_PARTS_PER_TIER = 8

Model = TypeVar("Model", bound=MLReadable)


@dataclass(frozen=True)
class Commit:
    """Metadata for one committed version, including its subfolders by part name and its tag.

    If ``patch_keys`` is set, every part after the first overrides earlier rows with the same keys.
    """

    version: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    schema: dict | None = None
    tag: str | None = None
    patch_keys: Sequence[str] = ()


class _VersionedFolder:
    """A folder whose current contents are defined by its latest commit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._commits = Folder(spark, f"{self.path}/commits")
        self.commit = Commit()
        if version := self._latest_version():
            self.commit = Commit(
                **json.loads(self._commits.read_text(_commit_name(version)))
            )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.commit.version > 0

    def folders(self, parts: Iterable[str] | None = None) -> list[str]:
        """Return the current data folders for ``parts``, or for all parts by default."""
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been published in {self.path}")
        part_folders = self.commit.parts
        names = (
            part_folders
            if parts is None
            else [name for name in parts if name in part_folders]
        )
        return [f"{self.path}/{part_folders[name]}" for name in names]

    def obsolete_folders(self) -> list[str]:
        """Return the subfolders of superseded or uncommitted writes, which new readers ignore."""
        referenced = {folder.split("/")[0] for folder in self.commit.parts.values()} | {
            "commits"
        }
        names = Folder(self.spark, self.path).names()
        return [f"{self.path}/{name}" for name in names if name not in referenced]

    def _latest_version(self) -> int:
        """Binary search the contiguous versions for the latest, to avoid listing every commit."""

        def is_missing(version: int) -> bool:
            return not self._commits.has(_commit_name(version))

        end = 1
        while not is_missing(end):
            end *= 2
        return bisect_left(range(end), True, end // 2 + 1, key=is_missing) - 1

    def _new_folder(self) -> str:
        return f"v{self.commit.version + 1}-{uuid.uuid4().hex[:8]}"

    def _publish(
        self,
        parts: dict[str, str],
        schema: StructType | None = None,
        tag: str | None = None,
        patch_keys: Sequence[str] = (),
    ) -> None:
        version = self.commit.version + 1
        commit = Commit(version, parts, schema and schema.jsonValue(), tag, patch_keys)
        self._commits.create_text(_commit_name(version), json.dumps(asdict(commit)))
        self.commit = commit


class StoredModel(_VersionedFolder):
    """A versioned MLlib model. Readers see the previous version until a new one is fully saved."""

    def save(self, model: MLWritable) -> None:
        """Save ``model`` and commit it as the latest version."""
        folder = self._new_folder()
        model.save(f"{self.path}/{folder}")
        self._publish({_BASE_PART: folder})

    def load(self, model_class: type[Model]) -> Model:
        """Load the latest version of the model."""
        return model_class.load(self.folders()[0])


class StoredTable(_VersionedFolder):
    """A Parquet table that supports appends, full overwrites and overwrites of a named part.

    A write may carry a ``tag`` that identifies its input and acts as an idempotency key: a job
    that finds its own tag on the latest commit can skip the write.
    """

    def has_tag(self, tag: str | None) -> bool:
        """Return whether the latest commit has this tag."""
        return tag is not None and self.commit.tag == tag

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot. Later commits don't affect the returned DataFrame."""
        folders = self.folders(parts)
        schema = StructType.fromJson(self.commit.schema)
        if not self.commit.patch_keys:
            return self._load(folders, schema)
        patches = self._load(folders[1:], patch_schema(schema))
        return apply_patches(
            self._load(folders[:1], schema), patches, self.commit.patch_keys
        )

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` unless it already has this tag, then read it back."""
        if not self.has_tag(tag):
            self._publish(self._save_parts(df), df.schema, tag)
        return self.read()

    def put(self, part: str, df: DataFrame) -> None:
        """Write ``df`` as the named part, overwriting that part if it exists."""
        folder = self._new_folder()
        self._save(df, f"{self.path}/{folder}")
        self._publish({**self.commit.parts, part: folder}, df.schema, part)

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append ``df`` unless the table has this tag, or it exists and ``df`` is empty.

        Small parts are compacted in tiers, so both the part count and the number of times a row is
        rewritten grow only logarithmically with the number of appends.
        """
        if not self.has_tag(tag) and not (self.exists() and df.isEmpty()):
            self._publish(self._save_appended(df), df.schema, tag)

    def _save_appended(self, df: DataFrame) -> dict[str, str]:
        parts = dict(self.commit.parts)
        tier = 0
        folders_to_compact = []
        while (
            len(tier_parts := fnmatch.filter(parts, f"tier{tier}-*")) + 1
            >= _PARTS_PER_TIER
        ):
            folders_to_compact += [
                f"{self.path}/{parts.pop(name)}" for name in tier_parts
            ]
            tier += 1
        if folders_to_compact:
            df = df.union(self._load(folders_to_compact, df.schema)).hint("rebalance")
        folder = self._new_folder()
        self._save(df, f"{self.path}/{folder}")
        return {**parts, f"tier{tier}-{folder}": folder}

    def _save_parts(self, df: DataFrame) -> dict[str, str]:
        folder = self._new_folder()
        self._save(df, f"{self.path}/{folder}")
        return {_BASE_PART: folder}

    def _save(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)

    def _load(self, folders: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders)


class PartitionedTable(StoredTable):
    """A stored table partitioned by the expression ``partition_expr``, such as a month or day.

    A merge rewrites only the affected partitions. The expression must be non-null and have low
    cardinality, and its values must not need escaping in a path.

    Rows are shuffled by partition before writing unless ``clustered`` is set, meaning that the
    input is already split into moderately sized tasks that each span few table partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_expr: Column,
        clustered: bool = False,
    ) -> None:
        super().__init__(spark, path)
        self._partition = partition_expr.cast("string")
        self._clustered = clustered

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        return [name for (name,) in df.select(self._partition).distinct().collect()]

    def replace_parts(
        self, parts: Sequence[str], df: DataFrame, tag: str | None = None
    ) -> None:
        """Overwrite the named partitions with ``df`` without rewriting any others."""
        written_parts = self._save_parts(df)
        if unexpected_parts := written_parts.keys() - parts:
            raise ValueError(
                f"Rows fall outside the parts to replace: {sorted(unexpected_parts)}"
            )
        retained = {
            name: folder
            for name, folder in self.commit.parts.items()
            if name not in parts
        }
        self._publish(retained | written_parts, df.schema, tag)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        tag: str | None = None,
        affected_parts: Sequence[str] | None = None,
    ) -> None:
        """Overwrite ``affected_parts`` with ``merge_fn(existing rows, changes)``.

        The affected partitions default to those in ``changes``, which costs an extra scan of it. A
        table that doesn't exist yet is treated as empty, with the schema of ``changes``. Retrying
        the latest tagged merge is a no-op.
        """
        if self.has_tag(tag):
            return
        affected_parts = (
            self.parts_of(changes) if affected_parts is None else affected_parts
        )
        if self.exists() and not affected_parts:
            return
        merged = merge_fn(
            self.read(affected_parts) if self.exists() else changes.limit(0), changes
        )
        self.replace_parts(affected_parts, merged, tag)

    def upsert(
        self, changes: DataFrame, keys: Sequence[str], tag: str | None = None
    ) -> None:
        """Upsert ``changes``, replacing existing rows that have the same non-null ``keys``."""

        def replace_matches(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return updates.unionByName(existing.join(updates, list(keys), "left_anti"))

        self.merge(changes, replace_matches, tag)

    def _save_parts(self, df: DataFrame) -> dict[str, str]:
        folder = self._new_folder()
        df = df.withColumn(_PART_COLUMN, self._partition)
        # Rebalancing coalesces small partitions into few files and splits large ones across tasks.
        balanced = df if self._clustered else df.hint("rebalance", _PART_COLUMN)
        balanced.write.partitionBy(_PART_COLUMN).parquet(f"{self.path}/{folder}")
        part_folders = Folder(self.spark, f"{self.path}/{folder}").names()
        return {
            name.removeprefix(f"{_PART_COLUMN}="): f"{folder}/{name}"
            for name in part_folders
        }


class PatchedTable(StoredTable):
    """A merge-on-read table in which an update writes only the rows of the changed ``keys``.

    Patches are applied at read time and compacted into the base table once they exceed its size,
    so the cost of a rewrite is bounded by the changes that triggered it.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        super().__init__(spark, path)
        self._keys = keys

    def patch(self, keys_df: DataFrame, df: DataFrame, tag: str | None = None) -> None:
        """Replace all rows for the non-null keys in ``keys_df`` with ``df``.

        Keys with no rows in ``df`` are deleted. Retrying the latest tagged patch is a no-op.
        """
        if not self.exists():
            self.replace(df, tag)
        elif not self.has_tag(tag) and not keys_df.isEmpty():
            base_size, *patch_sizes = (
                Folder(self.spark, path).size() for path in self.folders()
            )
            if sum(patch_sizes) > base_size:
                self.compact()
            parts = self._save_appended(
                build_patch(keys_df, df, self._keys, self.commit.version)
            )
            self._publish(
                parts, StructType.fromJson(self.commit.schema), tag, self._keys
            )

    def compact(self) -> None:
        """Compact all patches into the base table so any Parquet reader can read its folder."""
        df = self.read()
        self._publish(self._save_parts(df), df.schema, self.commit.tag)


def save_tables(
    output: str, tables: Mapping[str, DataFrame], tag: str | None = None
) -> dict[str, DataFrame]:
    """Overwrite several tables under ``output`` concurrently and return the saved DataFrames."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(StoredTable(spark, f"{output}/{name}").replace, df, tag)
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *write_tasks)))


def _commit_name(version: int) -> str:
    return f"{version:010d}.json"
