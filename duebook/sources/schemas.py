"""Schemas and assumed keys of the lender's eleven source tables, and the schema of the credit bureau table.

Monetary amounts are in cents and timestamps are timezone-naive. The keys are business keys whose uniqueness is not
enforced: any of them may have duplicates, so jobs must not assume they are unique.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_ID = _CENTS = LongType()
_INT = IntegerType()
_TEXT = StringType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SCHEMAS = {
    "users": _build_schema(
        user_id=_ID,
        manager_id=_ID,
        user_type=_INT,
        used_credit_cents=_CENTS,
        credit_limit_cents=_CENTS,
        base_auth_date=_TIMESTAMP,
        base_auth_at=_TIMESTAMP,
        auth_on=_DATE,
        business=_TEXT,
        district=_TEXT,
        center=_TEXT,
        parent_company=_TEXT,
        company=_TEXT,
        area=_TEXT,
    ),
    "managers": _build_schema(
        manager_id=_ID,
        manager_name=_TEXT,
        employed=_INT,
        manager_department=_TEXT,
        manager_district=_TEXT,
        manager_center=_TEXT,
        hired_on=_DATE,
    ),
    "credit_limits": _build_schema(user_id=_ID, base_auth_at=_TIMESTAMP),
    "credit_grants": _build_schema(user_id=_ID, auth_at=_TIMESTAMP),
    "user_managers": _build_schema(user_id=_ID, manager_id=_ID),
    "user_orgs": _build_schema(
        org_user_id=_ID, business=_TEXT, district=_TEXT, center=_TEXT
    ),
    "credit_applications": _build_schema(
        application_id=_ID,
        user_id=_ID,
        business_type=_INT,
        product_code=_INT,
        state=_INT,
        credit_type=_INT,
        channel=_INT,
        created_at=_TIMESTAMP,
    ),
    "loan_orders": _build_schema(
        order_id=_ID,
        user_id=_ID,
        created_at=_TIMESTAMP,
        amount_cents=_CENTS,
        state=_INT,
        product_line=_INT,
    ),
    "repayments": _build_schema(
        order_id=_ID,
        instalment_no=_INT,
        user_id=_ID,
        created_at=_TIMESTAMP,
        due_on=_DATE,
        principal_cents=_CENTS,
        outstanding_cents=_CENTS,
        dpd=_INT,
        settled_dpd=_INT,
    ),
    "loan_snapshots": _build_schema(
        order_id=_ID,
        user_id=_ID,
        snapshot_date=_DATE,
        booked_on=_DATE,
        order_type=_INT,
        principal_cents=_CENTS,
        outstanding_cents=_CENTS,
        dpd=_INT,
        next_due_on=_DATE,
    ),
    "decision_log": _build_schema(
        decision_id=_ID,
        user_id=_ID,
        log_date=_DATE,
        decided_at=_TIMESTAMP,
        scene=_INT,
        payload=_TEXT,
    ),
    "bureau_outcomes": _build_schema(
        user_id=_ID, reported_on=_DATE, other_loans=_INT, worst_dpd=_INT
    ),
}

ASSUMED_KEYS = {
    "users": ("user_id",),
    "managers": ("manager_id",),
    "credit_limits": ("user_id",),
    "credit_grants": ("user_id",),
    "user_managers": ("user_id",),
    "user_orgs": ("org_user_id",),
    "credit_applications": ("application_id",),
    "loan_orders": ("order_id",),
    "repayments": ("order_id", "instalment_no"),
    "loan_snapshots": ("order_id", "snapshot_date"),
    "decision_log": ("decision_id",),
}

# A customer's organization hierarchy, from highest level to lowest. ``user_orgs`` has the first three.
ORG_LEVELS = ("business", "district", "center", "parent_company", "company", "area")
REGION_LEVELS = ORG_LEVELS[:3]


class SchemaError(ValueError):
    """Raised when a declared column of a source table is missing or has the wrong type."""


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise ``SchemaError`` listing every declared column of ``table`` that is missing or mistyped in ``actual_schema``.

    Extra columns are allowed and names are case-insensitive. ``TimestampType`` is accepted in place of
    ``TimestampNTZType`` because many catalogs support no other timestamp type.
    """
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif actual_type != field.dataType and (actual_type, field.dataType) != (
            TimestampType(),
            _TIMESTAMP,
        ):
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
