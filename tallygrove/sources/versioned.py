"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before it writes the new one, so a failure loses both. Here every write
goes to a new directory, and a small numbered commit file then lists the directories that make up the table.
Readers use the latest commit and never see a partial write. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallygrove.sources.paths import SharedPath

# The integer column that determines which partition a row is written to.
PARTITION_COLUMN = "part"

_DEFAULT_PARTITION = "all"
_COMMIT_FILE_PATTERN = r"[0-9]{10}\.json"


@dataclass(frozen=True)
class Commit:
    """One table version: its data directories keyed by part name, and writer metadata such as progress."""

    version: int
    schema: dict[str, Any]
    parts: dict[str, str]
    notes: dict[str, Any]


class VersionedTable:
    """A table that supports atomic overwrite, partition overwrite and append."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = SharedPath(spark, path)
        self._commits = self._root / "commits"
        self._own_folders: set[str] = set()
        self._own_version = 0

    def commit(self, version: int | None = None) -> Commit:
        """Return the commit for ``version`` (default: latest). A table that was never written is at version 0."""
        version = self._newest_version() if version is None else version
        if version == 0:
            return Commit(0, {}, {}, {})
        return Commit(**json.loads(self._commit_file(version).read_text()))

    def folders(self, version: int | None = None) -> list[str]:
        """Return the data directories for ``version`` (default: latest)."""
        return [
            f"{self._root}/{directory}"
            for directory in self.commit(version).parts.values()
        ]

    def read(self, version: int | None = None) -> DataFrame:
        commit = self.commit(version)
        if commit.version == 0:
            raise FileNotFoundError(f"no table has been written to {self._root}")
        return self._scan(commit.parts.values(), StructType.fromJson(commit.schema))

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if the table was never written."""
        return self.read() if self._newest_version() else self._scan([], schema)

    def read_partitions(
        self, partitions: Collection[int], schema: StructType
    ) -> DataFrame:
        """Read the given partitions of the latest version, without ``PARTITION_COLUMN``."""
        return self._scan(
            [
                directory
                for name, directory in self.commit().parts.items()
                if int(name) in partitions
            ],
            schema,
        )

    def replace(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **notes: Any
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back."""
        write_fn = partial(rows.write.parquet, partitionBy=list(partition_by) or None)
        return self._scan(
            [self.replace_by(write_fn, rows.schema, **notes)], rows.schema
        )

    def replace_by(
        self, write_fn: Callable[[str], None], schema: StructType, **notes: Any
    ) -> str:
        """Overwrite the table with the data ``write_fn`` writes to a new directory, and return the directory name."""
        previous_commit = self.commit()
        directory = self._fill_folder(write_fn)
        self._publish(previous_commit, schema, {_DEFAULT_PARTITION: directory}, notes)
        return directory

    def replace_partitions(
        self, partitions: Collection[int], rows: DataFrame, **notes: Any
    ) -> None:
        """Overwrite the given partitions with ``rows``. Each row's ``PARTITION_COLUMN`` must be in ``partitions``."""
        previous_commit = self.commit()
        directory = self._fill_folder(
            partial(rows.write.parquet, partitionBy=PARTITION_COLUMN)
        )
        parts = {
            name: part_path
            for name, part_path in previous_commit.parts.items()
            if int(name) not in partitions
        }
        for partition_dir in (self._root / directory).names(
            f"{PARTITION_COLUMN}=-?[0-9]+"
        ):
            parts[partition_dir.partition("=")[2]] = f"{directory}/{partition_dir}"
        self._publish(
            previous_commit,
            rows.drop(PARTITION_COLUMN).schema,
            parts,
            previous_commit.notes | notes,
        )

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append ``rows`` as a new data directory."""
        previous_commit = self.commit()
        directory = self._fill_folder(rows.write.parquet)
        self._publish(
            previous_commit,
            rows.schema,
            previous_commit.parts | {directory: directory},
            previous_commit.notes | notes,
        )

    def _newest_version(self) -> int:
        """Return the latest version. Writers cache their last version to avoid listing the commit log every batch."""
        if self._own_version and not self._commit_file(self._own_version + 1).exists():
            return self._own_version
        return int(
            max(self._commits.names(_COMMIT_FILE_PATTERN), default="0").removesuffix(
                ".json"
            )
        )

    def _commit_file(self, version: int) -> SharedPath:
        return self._commits / f"{version:010d}.json"

    def _scan(self, directories: Iterable[str], schema: StructType | str) -> DataFrame:
        root = str(self._root)
        paths = [f"{root}/{directory}" for directory in directories]
        df = self._spark.read.schema(schema).parquet(*paths)
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins with it.
        return df if paths else df.limit(0)

    def _fill_folder(self, write_fn: Callable[[str], None]) -> str:
        directory = f"data-{uuid.uuid4().hex}"
        write_fn(f"{self._root}/{directory}")
        self._own_folders.add(directory)
        return directory

    def _publish(
        self,
        previous_commit: Commit,
        schema: StructType,
        parts: Mapping[str, str],
        notes: Mapping[str, Any],
    ) -> None:
        commit = Commit(
            previous_commit.version + 1, schema.jsonValue(), dict(parts), dict(notes)
        )
        temp_path = self._root / f"draft-{uuid.uuid4().hex}"
        self._commit_file(commit.version).create_text(
            json.dumps(asdict(commit)), temp_path
        )
        self._own_version = commit.version
        self._drop_own_superseded_folders(previous_commit, commit)

    def _drop_own_superseded_folders(self, *retained_commits: Commit) -> None:
        """Delete directories this instance wrote that no retained commit references. Earlier runs' files are kept."""
        referenced_dirs = {
            part_path.split("/")[0]
            for commit in retained_commits
            for part_path in commit.parts.values()
        }
        for directory in self._own_folders - referenced_dirs:
            (self._root / directory).remove()
        self._own_folders &= referenced_dirs


def read_output(spark: SparkSession, output_dir: str, table_name: str) -> DataFrame:
    """Read the latest version of ``table_name`` from a job's output directory."""
    return VersionedTable(spark, f"{output_dir}/{table_name}").read()


def resolve_parquet_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the data paths of an input, which may be plain Parquet or a versioned table written by another job."""
    directories = (
        VersionedTable(spark, path).folders()
        if SharedPath(spark, path).is_folder()
        else []
    )
    return directories or [path]
