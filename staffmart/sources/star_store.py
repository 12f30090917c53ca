"""Star schema storage: one Parquet directory per table under a common root.

Tables are never overwritten in place. A new version is staged under ``_incoming`` and swapped in by
renaming, and the old version is archived under ``_retired``. Neither directory is cleaned up.
"""

import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staffmart.errors import IncompleteWarehouseError
from staffmart.runtime import run_concurrently, new_scratch_path
from staffmart.schema import (
    DIM_JOB,
    KEYED_STAR_TABLES,
    STAR_TABLE_NAMES,
    STAR_TABLES,
    TableSpec,
)
from staffmart.sources import filesystem
from staffmart.sources.joint_files import can_write_in_parallel, write_in_parallel

log = logging.getLogger(__name__)

TableHook = Callable[[str], None]

_RUN_ID_MARKER = "_RUN_ID"


class FolderState(NamedTuple):
    """``state`` is 'ok' (has Parquet files), 'empty' (has none) or 'missing' (no directory)."""

    state: str
    parquet_files: int


class StarStore:
    """Reads, replaces and inspects the tables under ``root``. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, StructType | None] = {}

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "StarStore":
        """Create an empty store in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read all of a table's Parquet files."""
        table_dir = self._current(name)
        return self.spark.read.load(table_dir, "parquet", self._schemas.get(table_dir))

    def read_all(self, names: Iterable[str] = STAR_TABLE_NAMES) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in names}

    def table_specs(self) -> Sequence[TableSpec]:
        """Return the table specs for the stored layout, in load order."""
        has_surrogate_keys = DIM_JOB.surrogate_key in self.read(DIM_JOB.name).columns
        return KEYED_STAR_TABLES if has_surrogate_keys else STAR_TABLES

    def write(
        self,
        name: str,
        df: DataFrame,
        max_files: int | None = None,
        run_id: str | None = None,
    ) -> None:
        """Replace a table with ``df``, which may be derived from that same table."""
        self.swap_in(name, self.stage(name, df, max_files, run_id))

    def stage(
        self,
        name: str,
        df: DataFrame,
        max_files: int | None = None,
        run_id: str | None = None,
        parallel_write: bool = False,
    ) -> str:
        """Write a new version of a table to a staging directory and return its path.

        ``max_files`` limits the file count, and therefore the parallelism of the final Spark stage.
        With ``parallel_write``, all tasks write to those files concurrently instead, provided
        :func:`can_write_in_parallel` allows it.
        """
        staging_dir = self.path(f"_incoming/{name}-{uuid.uuid4().hex}")
        if max_files is None:
            df.write.parquet(staging_dir)
        elif parallel_write and can_write_in_parallel(df, staging_dir):
            write_in_parallel(df, staging_dir, max_files)
        else:
            if parallel_write:
                log.warning(
                    "tasks cannot share the files of %s; each takes one task",
                    staging_dir,
                )
            df.coalesce(max_files).write.parquet(staging_dir)
        self._schemas[staging_dir] = df.schema
        if run_id is not None:
            filesystem.write_note(self.spark, f"{staging_dir}/{_RUN_ID_MARKER}", run_id)
        return staging_dir

    def swap_in(self, name: str, staging_dir: str) -> None:
        """Promote a staged table to live. If interrupted midway, reads return the old version."""
        live_dir = self.path(name)
        outgoing_dir = self._outgoing(name)
        if filesystem.exists(self.spark, live_dir):
            self._retire(name)
            filesystem.rename(self.spark, live_dir, outgoing_dir)
        try:
            filesystem.rename(self.spark, staging_dir, live_dir)
        except OSError:
            if self._current(name) == outgoing_dir:
                filesystem.rename(self.spark, outgoing_dir, live_dir)
            raise
        self._schemas[live_dir] = self._schemas.pop(staging_dir, None)
        self.spark.catalog.refreshByPath(live_dir)
        self._retire(name)
        log.info("stored %s", live_dir)

    def write_all(
        self,
        tables: Mapping[str, DataFrame],
        *,
        max_files: int | None = None,
        run_id: str | None = None,
        after_table: TableHook | None = None,
    ) -> None:
        """Stage all tables, then swap them in. The swaps are not atomic across tables.

        Each table is tagged with the run id, which makes a partial load detectable and lets a
        restart with the same ``run_id`` skip completed tables. With an ``after_table`` hook, tables
        are replaced sequentially, and an exception in the hook aborts the run.
        """
        run_id = run_id or uuid.uuid4().hex

        def ensure_staged(name: str) -> str:
            existing_dir = self._staged_by(name, run_id)
            return existing_dir or self.stage(name, tables[name], max_files, run_id)

        for names in (
            [list(tables)] if after_table is None else [[name] for name in tables]
        ):
            pending = [name for name in names if self.run_id(name) != run_id]
            for name, staging_dir in zip(
                pending, run_concurrently(self.spark, ensure_staged, pending)
            ):
                self.swap_in(name, staging_dir)
            if after_table is not None:
                after_table(*names)

    def finish_swaps(self, names: Sequence[str]) -> None:
        """Complete a :meth:`write_all` of these tables that was interrupted between swaps."""
        run_id = self.run_id(names[0])
        for name in names[1:]:
            if self.run_id(name) != run_id and (
                staging_dir := self._staged_by(name, run_id)
            ):
                self.swap_in(name, staging_dir)

    def run_id(self, name: str) -> str | None:
        """Return the id of the run that wrote the table, if one was recorded."""
        return filesystem.read_text_file(
            self.spark, f"{self._current(name)}/{_RUN_ID_MARKER}"
        )

    def inspect(self, name: str) -> FolderState:
        table_dir = self._current(name)
        if not filesystem.is_directory(self.spark, table_dir):
            return FolderState("missing", 0)
        file_count = filesystem.count_parquet_files(self.spark, table_dir)
        return FolderState("ok" if file_count else "empty", file_count)

    def stored_bytes(self, name: str) -> int:
        """Return the total size of a table's files in bytes."""
        return filesystem.get_directory_size(self.spark, self._current(name))

    def require_complete(self, names: Sequence[str] = STAR_TABLE_NAMES) -> None:
        """Raise an error listing any tables that are missing, empty or from different runs."""
        states = {name: self.inspect(name).state for name in names}
        problems = {name: state for name, state in states.items() if state != "ok"}
        if problems:
            raise IncompleteWarehouseError(self.root, problems)
        runs = {name: f"from run {self.run_id(name)}" for name in names}
        if len(set(runs.values())) > 1:
            raise IncompleteWarehouseError(self.root, runs)

    def _outgoing(self, name: str) -> str:
        return self.path(f"_outgoing/{name}")

    def _current(self, name: str) -> str:
        """Return the table's live directory, falling back to the outgoing one during a swap."""
        live_dir = self.path(name)
        outgoing_dir = self._outgoing(name)
        return next(
            (p for p in (live_dir, outgoing_dir) if filesystem.exists(self.spark, p)),
            live_dir,
        )

    def _retire(self, name: str) -> None:
        if filesystem.exists(self.spark, self._outgoing(name)):
            archive_dir = self.path(f"_retired/{name}-{uuid.uuid4().hex}")
            filesystem.rename(self.spark, self._outgoing(name), archive_dir)

    def _staged_by(self, name: str, run_id: str | None) -> str | None:
        """Return the table directory that the run fully staged but did not swap in, if any."""
        for dirname in filesystem.list_dirs_containing(
            self.spark, self.path("_incoming"), _RUN_ID_MARKER
        ):
            staging_dir = self.path(f"_incoming/{dirname}")
            marker = f"{staging_dir}/{_RUN_ID_MARKER}"
            if (
                dirname.startswith(f"{name}-")
                and filesystem.read_text_file(self.spark, marker) == run_id
            ):
                return staging_dir
        return None
