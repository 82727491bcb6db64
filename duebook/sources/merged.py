"""Merge-on-read tables, whose write cost scales with the size of the changes rather than the size of the table."""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from duebook.functions.dates import in_period, truncate_to_month
from duebook.sources.files import Location
from duebook.sources.tables import create_empty_df

MergeFunction = Callable[[DataFrame], DataFrame]
"""An aggregation that merges rows. It must be associative and commutative so that partial results can be re-merged."""

Period = tuple[datetime, datetime]

FAN_IN = 8
_MERGE_MARKER = "_merged"


def make_sum_merger(*keys: str) -> MergeFunction:
    """Return a merge function that groups by ``keys`` and sums all other columns."""
    return lambda df: df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in df.drop(*keys).columns]
    )


class MergedTable:
    """A single-writer table stored as Parquet segments whose rows are merged with ``fold`` at read time.

    Each merge writes its changes as one new segment. Segments use tiered compaction: the merge that would bring a
    level to ``FAN_IN`` segments instead compacts it into one segment at the next level. A row is therefore rewritten
    once per level, and a million merges leave fewer than fifty active segments.

    Merges are atomic: each writes only to an inactive segment slot and then commits with a marker file. A failure at
    any point leaves the table in either its pre-merge or its post-merge state.

    If a ``time`` column is given, it must be non-null, and segments are partitioned by its month and sorted by it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        fold: MergeFunction = lambda df: df,
        time: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(columns)
        self._fold = fold
        self._time = time

    def read(self, periods: Sequence[Period] | None = None) -> DataFrame:
        """Read and merge all rows, or only those with a ``time`` in ``periods``, pruning other month partitions."""
        merge_count, _ = self._progress()
        segments = self._segments(merge_count)
        if periods is None:
            return self._fold(self._scan(segments))
        folders = [
            folder
            for segment in segments
            for folder in self._month_folders(segment, periods)
        ]
        period_filter = reduce(
            or_, [in_period(self._time, *period) for period in periods], lit(False)
        )
        return self._fold(self._scan(folders).filter(period_filter))

    def merge(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Merge ``changes_df``, evaluating it exactly once. Batches must arrive in order; replayed ones are skipped."""
        merge_count, last_batch_id = self._progress()
        if batch_id is not None and batch_id <= last_batch_id:
            # Evaluate the batch anyway: a stateful stream only commits its state when the batch is computed.
            changes_df.write.format("noop").mode("overwrite").save()
            return
        current_segments = set(self._segments(merge_count))
        next_segments = set(self._segments(merge_count + 1))
        (target_path,) = next_segments - current_segments
        merged_df = self._fold(
            changes_df.to(self._schema).unionByName(
                self._scan(sorted(current_segments - next_segments))
            )
        )
        if self._time is None:
            writer = merged_df.write
        else:
            rebalanced_df = merged_df.withColumn(
                "month", truncate_to_month(self._time)
            ).hint("rebalance", "month")
            writer = rebalanced_df.sortWithinPartitions(
                "month", self._time
            ).write.partitionBy("month")
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            target_path
        )
        Location(
            self._spark,
            f"{target_path}/{_MERGE_MARKER}_{merge_count + 1}_{last_batch_id if batch_id is None else batch_id}",
        ).touch()

    def _progress(self) -> tuple[int, int]:
        """Return the number of committed merges and the last committed batch ID."""
        markers = Location(self._spark, self._path).names_matching(
            f"*/{_MERGE_MARKER}_*"
        )
        return max(
            (tuple(map(int, marker.split("_")[-2:])) for marker in markers),
            default=(0, -1),
        )

    def _segments(self, merge_count: int) -> list[str]:
        segments, level = [], 0
        while merge_count:
            merge_count, segment_count = divmod(merge_count, FAN_IN)
            segments += [
                f"{self._path}/segment-{level}-{slot}" for slot in range(segment_count)
            ]
            level += 1
        return segments

    def _month_folders(self, segment: str, periods: Sequence[Period]) -> list[str]:
        def overlaps_periods(month: date) -> bool:
            return any(
                start.date().replace(day=1) <= month <= end.date()
                for start, end in periods
            )

        partitions = Location(self._spark, segment).names_matching("month=*")
        return [
            f"{segment}/{name}"
            for name in partitions
            if overlaps_periods(date.fromisoformat(name.removeprefix("month=")))
        ]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self._spark, self._schema)
        return (
            self._spark.read.schema(self._schema)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )
