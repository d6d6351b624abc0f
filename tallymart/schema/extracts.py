"""Schemas for the marketplace's extracts and change feeds, with warehouse column constraints."""

from __future__ import annotations

from dataclasses import dataclass

# Warehouse column limits: maximum string length, or maximum digits before the decimal point.
ID_LENGTH = 50
NAME_LENGTH = 100
PREFIX_LENGTH = 10
STATE_LENGTH = 2
COORDINATE_DIGITS = 5
MONEY_DIGITS = 8

# Optional column that lists the parse errors for each CSV row.
PARSE_ERRORS = "flaws"
PARSE_ERRORS_TYPE = "array<struct<column_name: string, bad_value: string>>"


@dataclass(frozen=True)
class TextFormat:
    """The target type and regex pattern for a typed value stored in a string column."""

    type: str
    pattern: str


INTEGER = TextFormat("int", "-?[0-9]{1,9}")
MONEY = TextFormat("decimal(10,2)", "-?[0-9]{1,8}(?:[.][0-9]{1,2})?")
TIME = TextFormat(
    "timestamp_ntz", "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
)


@dataclass(frozen=True)
class Field:
    """One column of an extract.

    ``holds`` is the format of a string column that the warehouse casts later. A ``required`` field
    needs a value in every row, while an ``optional`` one may be absent from a CSV file altogether.
    """

    name: str
    type: str = "string"
    holds: TextFormat | None = None
    max_length: int | None = None
    max_digits: int | None = None
    required: bool = False
    optional: bool = False


@dataclass(frozen=True)
class Extract:
    """A source table. ``key`` should be unique per row; ``multiline`` marks free-text extracts."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    multiline: bool = False

    @property
    def columns(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


ORDER_ITEMS = Extract(
    "raw_order_items",
    (
        Field("order_id", required=True),
        Field("order_item_id", holds=INTEGER, required=True),
        Field("product_id"),
        Field("seller_id"),
        Field("shipping_limit_date", holds=TIME),
        Field("price", holds=MONEY, max_digits=MONEY_DIGITS),
        Field("freight_value", holds=MONEY, max_digits=MONEY_DIGITS),
    ),
    key=("order_id", "order_item_id"),
)

ORDERS = Extract(
    "raw_orders",
    (
        Field("order_id", required=True),
        Field("customer_id"),
        Field("order_status"),
        Field("order_purchase_timestamp", holds=TIME, required=True),
        Field("order_approved_at", holds=TIME),
        Field("order_delivered_carrier_date", holds=TIME),
        Field("order_delivered_customer_date", holds=TIME),
        Field("order_estimated_delivery_date", holds=TIME),
    ),
    key=("order_id",),
)

ORDER_PAYMENTS = Extract(
    "raw_order_payments",
    (
        Field("order_id"),
        Field("payment_sequential", holds=INTEGER),
        Field("payment_type"),
        Field("payment_installments", holds=INTEGER),
        Field("payment_value", holds=MONEY),
    ),
    key=("order_id", "payment_sequential"),
)

ORDER_REVIEWS = Extract(
    "raw_order_reviews",
    (
        Field("review_id"),
        Field("order_id"),
        Field("review_score", holds=INTEGER),
        Field("review_comment_title"),
        Field("review_comment_message"),
        Field("review_creation_date", holds=TIME),
        Field("review_answer_timestamp", holds=TIME),
    ),
    key=("review_id",),
    multiline=True,
)

CUSTOMERS = Extract(
    "raw_customers",
    (
        Field("customer_id", max_length=ID_LENGTH, required=True),
        Field("customer_unique_id", max_length=ID_LENGTH),
        Field("customer_zip_code_prefix", max_length=PREFIX_LENGTH),
        Field("customer_city", max_length=NAME_LENGTH),
        Field("customer_state", max_length=STATE_LENGTH),
    ),
    key=("customer_id",),
)

SELLERS = Extract(
    "raw_sellers",
    (
        Field("seller_id", max_length=ID_LENGTH, required=True),
        Field("seller_zip_code_prefix", max_length=PREFIX_LENGTH),
        Field("seller_city", max_length=NAME_LENGTH),
        Field("seller_state", max_length=STATE_LENGTH),
    ),
    key=("seller_id",),
)

# "lenght" is how the source system spells it.
PRODUCTS = Extract(
    "raw_products",
    (
        Field("product_id", max_length=ID_LENGTH, required=True),
        Field("product_category_name", max_length=NAME_LENGTH),
        Field("product_name_lenght", "int"),
        Field("product_description_lenght", "int"),
        Field("product_photos_qty", "int"),
        Field("product_weight_g", "int"),
        Field("product_length_cm", "int"),
        Field("product_height_cm", "int"),
        Field("product_width_cm", "int"),
    ),
    key=("product_id",),
)

GEOLOCATION = Extract(
    "raw_geolocation",
    (
        Field("geolocation_line", "bigint", optional=True),
        Field("geolocation_zip_code_prefix", max_length=PREFIX_LENGTH, required=True),
        Field("geolocation_lat", "double", max_digits=COORDINATE_DIGITS),
        Field("geolocation_lng", "double", max_digits=COORDINATE_DIGITS),
        Field("geolocation_city", max_length=NAME_LENGTH),
        Field("geolocation_state", max_length=STATE_LENGTH),
        Field("extract_date", "date", optional=True),
    ),
    key=("geolocation_line",),
)

CATEGORY_TRANSLATION = Extract(
    "category_translation",
    (
        Field("product_category_name", required=True),
        Field("product_category_name_english"),
    ),
    key=("product_category_name",),
)

# Each change feed row has these three metadata columns, followed by the full updated record.
_CHANGE_FIELDS = (
    Field("update_id", "bigint"),
    Field("changed_at", "timestamp_ntz"),
    Field("received_at", "timestamp_ntz"),
)

ORDER_UPDATES = Extract(
    "order_updates", _CHANGE_FIELDS + ORDERS.fields, key=("update_id",)
)

PRODUCT_UPDATES = Extract(
    "product_updates", _CHANGE_FIELDS + PRODUCTS.fields, key=("update_id",)
)

PROFILE_UPDATES = Extract(
    "profile_updates",
    (
        *_CHANGE_FIELDS,
        Field("profile_type"),
        Field("profile_id", max_length=ID_LENGTH, required=True),
        Field("customer_unique_id", max_length=ID_LENGTH),
        Field("zip_code_prefix", max_length=PREFIX_LENGTH),
        Field("city", max_length=NAME_LENGTH),
        Field("state", max_length=STATE_LENGTH),
    ),
    key=("update_id",),
)

TRANSACTIONS = (ORDER_ITEMS, ORDERS, ORDER_PAYMENTS, ORDER_REVIEWS)
MASTER_DATA = (CUSTOMERS, SELLERS, PRODUCTS, GEOLOCATION)
CHANGE_FEEDS = (ORDER_UPDATES, PROFILE_UPDATES, PRODUCT_UPDATES)
ALL = (*TRANSACTIONS, *MASTER_DATA, CATEGORY_TRANSLATION, *CHANGE_FEEDS)
