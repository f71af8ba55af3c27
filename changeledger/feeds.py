"""CDC feed definitions and schemas for the expense system.

A feed has one row per captured version of a record, so its key is not unique. Every feed ends
with the same five metadata columns, which are all that the generic operators depend on.
"""

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CREATED_AT = "created_at"
UPDATED_AT = "updated_at"
EXTRACTED_AT = "_sdc_extracted_at"
DELETED_AT = "_sdc_deleted_at"
LSN = "_sdc_lsn"

# Extra column on rows ingested from landing files.
RECORD_ID = "record_id"

TEXT = StringType()
TIME = TimestampNTZType()
MONEY = DecimalType(20, 2)

_METADATA_COLUMNS = {
    CREATED_AT: TIME,
    UPDATED_AT: TIME,
    EXTRACTED_AT: TIME,
    DELETED_AT: TIME,
    LSN: LongType(),
}


@dataclass(frozen=True)
class Feed:
    """A CDC feed definition: entity name, key column and business fields."""

    entity: str
    key: str
    fields: dict[str, DataType] = field(compare=False, repr=False)

    @property
    def table(self) -> str:
        return f"raw_{self.entity}"

    @property
    def schema(self) -> StructType:
        types = {self.key: TEXT, **self.fields, **_METADATA_COLUMNS}
        return StructType(
            [StructField(name, data_type) for name, data_type in types.items()]
        )

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def record_columns(self) -> list[str]:
        """The record's columns, excluding per-version CDC metadata."""
        return [self.key, *self.fields, CREATED_AT]

    @property
    def identity(self) -> list[str]:
        """The deduplication key: non-null columns that identify a change event."""
        return [self.key, EXTRACTED_AT, LSN]


CLAIMS = Feed(
    "expense_claims",
    "claim_id",
    {
        "employee_id": TEXT,
        "supplier_id": TEXT,
        "total_amount": MONEY,
        "currency": TEXT,
        "status": TEXT,
        "submitted_at": TIME,
    },
)
LINES = Feed(
    "expense_line_items",
    "line_item_id",
    {
        "claim_id": TEXT,
        "description": TEXT,
        "amount": MONEY,
        "currency": TEXT,
        "category": TEXT,
        "receipt_url": TEXT,
    },
)
EMPLOYEES = Feed(
    "employees",
    "employee_id",
    {
        "full_name": TEXT,
        "email": TEXT,
        "department": TEXT,
        "cost_centre": TEXT,
        "employment_status": TEXT,
        "manager_id": TEXT,
    },
)
SUPPLIERS = Feed(
    "suppliers",
    "supplier_id",
    {
        "supplier_name": TEXT,
        "category": TEXT,
        "country": TEXT,
        "is_active": BooleanType(),
        "vat_number": TEXT,
    },
)

FEEDS = (CLAIMS, LINES, EMPLOYEES, SUPPLIERS)
FEEDS_WITH_HISTORY = (CLAIMS, LINES, EMPLOYEES)
