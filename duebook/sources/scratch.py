"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a result truncates its lineage in a way that survives executor loss. It also gives the optimizer the
actual size of the result, which it can only estimate for a plan with joins.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from duebook.sources.files import ScratchFolder

_scratch_scope: ContextVar[list["ScratchTable"]] = ContextVar("scratch_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="duebook-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> ScratchFolder:
    """Return a uniquely named scratch folder under the shared checkpoint folder."""
    return ScratchFolder(
        spark,
        f"{get_shared_folder(spark)}/duebook/{spark.sparkContext.applicationId}",
        prefix,
    )


class ScratchTable:
    """A DataFrame written to a new scratch folder and read back as ``rows``. It is deleted on application exit."""

    def __init__(self, rows: DataFrame):
        self._folder = new_scratch_folder(rows.sparkSession, "scratch")
        self._reader = rows.sparkSession.read.schema(rows.schema).option(
            "recursiveFileLookup", True
        )
        self._parts = 0
        _scratch_scope.get([]).append(self)
        self.rows = self.append(rows)
        self._folder.remove_on_exit()

    def append(self, rows: DataFrame) -> DataFrame:
        """Append rows with the same schema and return a DataFrame that reads only those rows."""
        part_path = f"{self._folder.path}/{self._parts}"
        self._parts += 1
        rows.write.parquet(part_path)
        return self._reader.parquet(part_path)

    def with_appended(self) -> DataFrame:
        """Read the initial ``rows`` and all appended rows in a single scan."""
        return self._reader.parquet(self._folder.path)

    def discard(self) -> None:
        """Delete this table's files. Call this only when nothing reads them any more."""
        self._folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table so that plans can reuse them without recomputation."""
    return ScratchTable(rows).rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created inside the ``with`` block on exit.

    A job's result may lazily read these tables, so the caller controls cleanup: consume the result inside the block.
    """
    scratch_tables = []
    token = _scratch_scope.set(scratch_tables)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for table in scratch_tables:
            table.discard()
