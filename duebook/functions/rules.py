"""Row-level business rules for customers, applications and orders. Null values never satisfy a predicate."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from duebook import codes


def is_real_customer(test_id_range: Sequence[int] = codes.TEST_ACCOUNTS) -> Column:
    """Check whether ``user_id`` is non-null and outside ``test_id_range``, the inclusive range of test account IDs."""
    return ~col("user_id").between(*test_id_range)


def is_approved() -> Column:
    """Check whether an application or order is in the approved state or any later one."""
    return col("state") >= codes.APPROVED_STATE


def is_newly_approved() -> Column:
    """Check whether an application is in exactly the approved state. The weekly funnels count only these."""
    return col("state") == codes.APPROVED_STATE


def is_credit_request() -> Column:
    return col("credit_type") != codes.NON_CREDIT_TYPE


def is_loan() -> Column:
    """Check whether an order was approved for a positive amount."""
    return is_approved() & (col("amount_cents") > 0)


def has_manager() -> Column:
    return col("manager_id") > codes.UNASSIGNED_MANAGER


def map_user_segment(
    user_type: Column,
    segments: Mapping[str, Sequence[int]] = codes.USER_TYPES_BY_SEGMENT,
) -> Column:
    """Map a user type to its segment, or to null if the type is unmapped."""
    return coalesce(
        *[
            when(user_type.isin(*user_types), segment)
            for segment, user_types in segments.items()
        ]
    )


def reclassify_product(
    product: Column, gap_days: Column, max_gap_days: int = codes.FOLLOW_UP_GAP_DAYS
) -> Column:
    """Reclassify the follow-up product as the initial one if applied for within ``max_gap_days`` of the base grant."""
    is_early_follow_up = (product == codes.FOLLOW_UP_PRODUCT) & (
        gap_days <= max_gap_days
    )
    return when(is_early_follow_up, codes.INITIAL_PRODUCT).otherwise(product)
