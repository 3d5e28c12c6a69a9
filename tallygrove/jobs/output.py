"""Writers for a job's output tables. Read them back with ``tallygrove.sources.versioned.read_output``."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from tallygrove import __version__
from tallygrove.cluster import background, run_concurrently
from tallygrove.sources.versioned import VersionedTable


def write_table(folder: str, name: str, rows: DataFrame) -> DataFrame:
    """Overwrite table ``name`` in ``folder`` and return the written table."""
    return VersionedTable(rows.sparkSession, f"{folder}/{name}").replace(rows)


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Overwrite the named tables in ``folder`` concurrently and return the written tables."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(write_table, folder, name, df) for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *write_tasks)))


class ResumableStages:
    """Checkpoints the tables of a long job, so that a rerun reuses those already completed for the same input.

    The input fingerprint covers file paths, sizes and modification times, the settings and the package version.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        input_paths: Sequence[str],
        settings: object = None,
    ):
        self._spark, self._folder = spark, folder
        files_df = spark.read.load(
            list(input_paths), "binaryFile", recursiveFileLookup=True
        )
        digest = files_df.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]
        self.notes = {"made_from": f"{__version__} {digest} {settings!r}"}

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def is_finished(self, name: str) -> bool:
        """Return whether the latest commit of table ``name`` matches this run's fingerprint in ``notes``."""
        return (
            self._table(name).commit().notes.get("made_from") == self.notes["made_from"]
        )

    def table(self, name: str, builder: Callable[[], DataFrame]) -> DataFrame:
        """Return table ``name``, building and writing it first unless it is up to date."""
        return self.tables(**{name: builder})[name]

    def tables(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Like ``table``, for multiple tables. Builders run sequentially while writes run in the background."""
        with background(self._spark) as submit:
            futures = {
                name: (
                    submit(self._table(name).read)
                    if self.is_finished(name)
                    else submit(
                        partial(self._table(name).replace, builder(), **self.notes)
                    )
                )
                for name, builder in builders.items()
            }
        return {name: future.result() for name, future in futures.items()}

    def _table(self, name: str) -> VersionedTable:
        return VersionedTable(self._spark, self.path(name))
