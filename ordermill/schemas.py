"""Schemas for the input feeds and the order history."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
ID = LongType()
TIMESTAMP = TimestampType()
PRICE = DecimalType(10, 2)
TOTAL = DecimalType(31, 2)


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields. File readers cannot enforce NOT NULL, so validation rules do."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    return StructType([*schema.fields, *build_schema(**fields).fields])


@dataclass(frozen=True)
class Feed:
    """An input feed definition: its CSV header, schema and business key."""

    name: str
    header: tuple[str, ...]
    schema: StructType
    key: str

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def header_line(self) -> str:
        return ",".join(self.header)

    @property
    def headed_schema(self) -> StructType:
        """The schema with its fields renamed to match the CSV header."""
        return build_schema(
            **{name: field.dataType for name, field in zip(self.header, self.schema)}
        )

    def with_column(self, header_name: str, name: str, data_type: DataType) -> Feed:
        schema = extend_schema(self.schema, **{name: data_type})
        return replace(self, header=(*self.header, header_name), schema=schema)

    def without(self, name: str) -> Feed:
        header = tuple(
            header_name
            for header_name, column in zip(self.header, self.columns)
            if column != name
        )
        schema = StructType([field for field in self.schema if field.name != name])
        return replace(self, header=header, schema=schema)

    def timestamped(self) -> Feed:
        """Return this feed with the arrival timestamp column appended, as in the nightly batches."""
        return self.with_column("LoadedAt", "loaded_at", TIMESTAMP)

    def dated(self) -> Feed:
        """Return this feed with the arrival date column appended, as in the daily deliveries."""
        return self.with_column("received_on", "received_on", DateType())

    def corrections(self) -> Feed:
        """Return the corrections feed, where each row holds a rejected record and all its new values."""
        original_fields = {field.name: field.dataType for field in self.schema}
        corrected_fields = {
            f"new_{name}": data_type for name, data_type in original_fields.items()
        }
        schema = build_schema(
            correction_id=ID,
            **original_fields,
            **corrected_fields,
            corrected_on=DateType(),
        )
        return Feed(
            f"{self.name} corrections", tuple(schema.names), schema, key="correction_id"
        )


# Inputs of the daily customer-order job.
CUSTOMER_MASTER = Feed(
    "customers",
    ("cid", "fname", "lname"),
    build_schema(cid=ID, fname=TEXT, lname=TEXT),
    key="cid",
)
ORDER_ENTRIES = Feed(
    "orders",
    ("oid", "cid", "oname"),
    build_schema(oid=ID, cid=ID, oname=TEXT),
    key="oid",
)

# Inputs of the ingest, history and spend jobs.
CUSTOMER = Feed(
    "customer",
    ("CustId", "Name", "EmailId", "Region"),
    build_schema(cust_id=TEXT, cust_name=TEXT, email_id=TEXT, cust_region=TEXT),
    key="cust_id",
)
ORDER = Feed(
    "order",
    ("OrderId", "ItemName", "PricePerUnit", "Qty", "Date", "CustId"),
    build_schema(
        order_id=TEXT,
        item_name=TEXT,
        price_per_unit=PRICE,
        qty=IntegerType(),
        order_date=TEXT,
        cust_id=TEXT,
    ),
    key="order_id",
)
# Orders from a source that provides line numbers, which are stable across corrections.
ORDER_LINE = Feed(
    "order",
    ("OrderId", "LineNo", *ORDER.header[1:]),
    StructType([ORDER.schema[0], StructField("line_no", ID), *ORDER.schema[1:]]),
    key="order_id",
)
CUSTOMER_DROP = CUSTOMER.timestamped()
ORDER_DROP = ORDER.timestamped()

CUSTOMER_DETAILS = ["cust_name", "email_id", "cust_region"]
ORDER_DETAILS = ["item_name", "price_per_unit", "qty", "order_date"]

# The order summary is the SCD Type 2 history of orders joined with their customers.
SUMMARY_KEY = ["cust_id", "order_id"]
LINE_SUMMARY_KEY = [*SUMMARY_KEY, "line_no"]
SUMMARY_COLUMNS = ["cust_id", *CUSTOMER_DETAILS, "order_id", *ORDER_DETAILS]
HISTORY_COLUMNS = ["is_active", "start_date", "end_date", "op_ts"]
ORDER_SUMMARY = extend_schema(
    StructType(
        [
            *CUSTOMER.schema.fields,
            *(ORDER.schema[name] for name in ["order_id", *ORDER_DETAILS]),
        ]
    ),
    is_active=BooleanType(),
    start_date=TIMESTAMP,
    end_date=TIMESTAMP,
    op_ts=TIMESTAMP,
)
