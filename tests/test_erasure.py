"""Test that erasure removes all of a customer's rows from the working copy, even after an interrupted run."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from duebook import jobs
from duebook.plans.loads import erasure
from duebook.sources.warehouse import Warehouse
from tests.rows import customer, instalment, make_loan, make_order
from tests.support import Stop, collect_rows, count_rows_per_file

ERASED = 3_000_000
ERASED_ORDER = 777
OTHER = 5_000_001


@pytest.fixture
def source(source_of):
    """Build a source where only ``loan_orders`` links order 777 to the erased customer."""
    return source_of(
        users=[customer(ERASED), customer(ERASED), *map(customer, range(1, 40))],
        user_orgs=[{"org_user_id": ERASED}],
        loan_orders=[
            make_order(ERASED_ORDER, user_id=ERASED),
            make_order(2, user_id=OTHER),
        ],
        repayments=[
            instalment(ERASED_ORDER, user_id=None),
            instalment(2, user_id=None),
        ],
        loan_snapshots=[
            make_loan(ERASED_ORDER, user_id=None),
            make_loan(ERASED_ORDER, user_id=OTHER),
        ],
    )


def find_residual_rows(directory):
    rows = [
        row
        for file in count_rows_per_file(directory)
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    return [
        row
        for row in rows
        if {ERASED, ERASED_ORDER} & set(row.values()) and OTHER not in row.values()
    ]


def assert_erased(result_df, directory):
    assert collect_rows(result_df.filter("rows_before > 0")) == [
        ("loan_orders", 2, 1, 0, 1, 1),
        ("loan_snapshots", 2, 0, 1, 1, 1),
        ("repayments", 2, 0, 1, 1, 0),
        ("user_orgs", 1, 1, 0, 0, 0),
        ("users", 41, 2, 0, 39, 39),
    ]
    assert find_residual_rows(directory) == []


def test_erasure_is_idempotent_and_rewrites_only_affected_bucket(
    spark, source, tmp_path
):
    original_contents = {file: file.read_bytes() for file in Path(source).iterdir()}
    jobs.customer_erasure(spark, source, output=str(tmp_path))
    rows_per_file = count_rows_per_file(tmp_path / "users.parquet")
    assert_erased(jobs.customer_erasure(spark, source, output=str(tmp_path)), tmp_path)
    assert count_rows_per_file(tmp_path / "users.parquet") == rows_per_file

    jobs.customer_erasure(spark, source, output=str(tmp_path), user_ids=[5])
    assert (
        len(
            rows_per_file.keys()
            - count_rows_per_file(tmp_path / "users.parquet").keys()
        )
        == 1
    )
    assert collect_rows(Warehouse(spark, str(tmp_path))["users"], "user_id") == [
        (n,) for n in range(1, 40) if n != 5
    ]
    assert {
        file: file.read_bytes() for file in Path(source).iterdir()
    } == original_contents


@pytest.mark.parametrize("table", ["repayments", "loan_snapshots"])
def test_restart_erases_linked_rows_and_restores_retained_rows(
    spark, source, tmp_path, monkeypatch, table
):
    original_overwrite = erasure.overwrite_partitions

    def crash_after_deleting_files(df, path, column):
        if table not in path:
            return original_overwrite(df, path, column)
        for file in count_rows_per_file(Path(path)):
            file.unlink()
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(erasure, "overwrite_partitions", crash_after_deleting_files)
        jobs.customer_erasure(spark, source, output=str(tmp_path), buckets=1)
    assert_erased(jobs.customer_erasure(spark, source, output=str(tmp_path)), tmp_path)


def test_rejects_source_path_as_output(spark, source):
    with pytest.raises(ValueError, match="overwrite the source"):
        jobs.customer_erasure(spark, source, output=source)
