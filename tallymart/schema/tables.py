"""Warehouse table definitions: four staging tables, seven dimensions and the sales fact table.

Table and column names are Portuguese because that is what the dashboards query. The README has a
glossary.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from tallymart.functions.dates import calendar_month
from tallymart.schema import extracts
from tallymart.schema.extracts import Extract

UNKNOWN_KEY = -1
NOT_APPLICABLE = "N/A"

# Identify the last change applied to a row. Null for rows loaded from an extract.
LAST_CHANGE_COLUMNS = {"last_changed_at": "timestamp_ntz", "last_update_id": "bigint"}

MEMBERS_PER_PARTITION = 2_000_000
ID_BUCKETS = 16


@dataclass(frozen=True)
class Partition:
    """An integer partition column derived from other columns in the row."""

    name: str
    value: Callable[[], Column]


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. ``key`` identifies a row; ``hidden`` columns are read only on request.

    Tables with the same layer and name compare equal.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition: Partition | None = None
    hidden: Mapping[str, str] = field(default_factory=dict)

    @property
    def path(self) -> str:
        return f"{self.layer}/{self.name}"

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Table) and self.path == other.path

    def __hash__(self) -> int:
        return hash(self.path)


@dataclass(frozen=True, eq=False, kw_only=True)
class StagingTable(Table):
    """An extract stored as trimmed strings, without casting or filtering."""

    extract: Extract


@dataclass(frozen=True, eq=False)
class MemberSource:
    """A source of dimension members. ``columns`` maps dimension columns to ``extract`` columns."""

    extract: Extract
    columns: Mapping[str, str]
    where: str = "true"


@dataclass(frozen=True, eq=False, kw_only=True)
class Dimension(Table):
    """A dimension table. Unmatched facts reference the ``unknown`` member (surrogate key -1)."""

    unknown: Mapping[str, Any]
    source: MemberSource | None = None
    feed: MemberSource | None = None

    @property
    def surrogate_key(self) -> str:
        return next(iter(self.columns))

    @property
    def natural_key(self) -> str:
        return self.key[0]


def quarantine_table(
    name: str, columns: Mapping[str, str], key: tuple[str, ...] = ()
) -> Table:
    """Define a quarantine table for rejected rows and the rules they violated."""
    return Table("quarantine", name, {**columns, "violations": "string"}, key)


def hash_partition(name: str) -> Partition:
    """Partition by the hash of an ID column, so a small batch of IDs reads few partitions."""
    return Partition("id_bucket", lambda: pmod(xxhash64(name), lit(ID_BUCKETS)))


def _staging_table(
    name: str, extract: Extract, partition: Partition | None = None, **hidden: str
) -> StagingTable:
    hidden[extracts.PARSE_ERRORS] = extracts.PARSE_ERRORS_TYPE
    return StagingTable(
        "stg", name, extract.columns, extract.key, partition, hidden, extract=extract
    )


def _key_range_partition(surrogate_key: str) -> Partition:
    return Partition(
        "key_block", lambda: expr(f"{surrogate_key} div {MEMBERS_PER_PARTITION}")
    )


STAGED_ITEMS = _staging_table("order_items", extracts.ORDER_ITEMS)
STAGED_ORDERS = _staging_table(
    "orders",
    extracts.ORDERS,
    partition=Partition(
        "purchase_month", lambda: calendar_month("order_purchase_timestamp")
    ),
    **LAST_CHANGE_COLUMNS,
)
STAGED_PAYMENTS = _staging_table("order_payments", extracts.ORDER_PAYMENTS)
STAGED_REVIEWS = _staging_table("order_reviews", extracts.ORDER_REVIEWS)

# Orders changed in staging since their facts were built, listed for each month they belonged to.
STALE_ORDERS = Table("stg", "stale_orders", {"order_id": "string", "month": "int"})

CALENDAR = Dimension(
    "dw",
    "dim_data",
    {
        "sk_data": "int",
        "data_completa": "date",
        "dia": "int",
        "mes": "int",
        "ano": "int",
        "trimestre": "int",
        "dia_semana": "string",
        "nome_mes": "string",
        "flag_fim_semana": "boolean",
    },
    key=("data_completa",),
    unknown={
        "data_completa": "1900-01-01",
        "dia": 1,
        "mes": 1,
        "ano": 1900,
        "trimestre": 1,
        "dia_semana": NOT_APPLICABLE,
        "nome_mes": NOT_APPLICABLE,
        "flag_fim_semana": False,
    },
)

ORDER_STATUS = Dimension(
    "dw",
    "dim_status_pedido",
    {
        "sk_status_pedido": "bigint",
        "status_pedido": "string",
        "descricao_status": "string",
    },
    key=("status_pedido",),
    unknown={"status_pedido": NOT_APPLICABLE, "descricao_status": "Não Aplicável"},
)

PAYMENT_TYPE = Dimension(
    "dw",
    "dim_pagamento",
    {
        "sk_pagamento": "bigint",
        "tipo_pagamento": "string",
        "descricao_pagamento": "string",
    },
    key=("tipo_pagamento",),
    unknown={"tipo_pagamento": NOT_APPLICABLE, "descricao_pagamento": "Não Aplicável"},
)

# Static order statuses and payment types with their labels. Keys are assigned in order from 1.
CODE_LISTS = {
    ORDER_STATUS: {
        "delivered": "Entregue",
        "shipped": "Enviado",
        "canceled": "Cancelado",
        "unavailable": "Indisponível",
        "invoiced": "Faturado",
        "processing": "Em Processamento",
        "created": "Criado",
        "approved": "Aprovado",
    },
    PAYMENT_TYPE: {
        "credit_card": "Cartão de Crédito",
        "boleto": "Boleto Bancário",
        "voucher": "Voucher / Vale",
        "debit_card": "Cartão de Débito",
        "not_defined": "Não Definido",
    },
}

CUSTOMER = Dimension(
    "dw",
    "dim_cliente",
    {
        "sk_cliente": "bigint",
        "nk_customer_id": "string",
        "customer_unique_id": "string",
        "customer_city": "string",
        "customer_state": "string",
        "customer_zip_code_prefix": "string",
    },
    key=("nk_customer_id",),
    partition=_key_range_partition("sk_cliente"),
    hidden=LAST_CHANGE_COLUMNS,
    unknown={
        "nk_customer_id": NOT_APPLICABLE,
        "customer_unique_id": NOT_APPLICABLE,
        "customer_city": NOT_APPLICABLE,
        "customer_state": "NA",
        "customer_zip_code_prefix": "00000",
    },
    source=MemberSource(
        extracts.CUSTOMERS,
        {
            "nk_customer_id": "customer_id",
            "customer_unique_id": "customer_unique_id",
            "customer_city": "customer_city",
            "customer_state": "customer_state",
            "customer_zip_code_prefix": "customer_zip_code_prefix",
        },
    ),
    feed=MemberSource(
        extracts.PROFILE_UPDATES,
        {
            "nk_customer_id": "profile_id",
            "customer_unique_id": "customer_unique_id",
            "customer_city": "city",
            "customer_state": "state",
            "customer_zip_code_prefix": "zip_code_prefix",
        },
        where="profile_type = 'customer'",
    ),
)

SELLER = Dimension(
    "dw",
    "dim_vendedor",
    {
        "sk_vendedor": "bigint",
        "nk_seller_id": "string",
        "seller_city": "string",
        "seller_state": "string",
        "seller_zip_code_prefix": "string",
    },
    key=("nk_seller_id",),
    partition=_key_range_partition("sk_vendedor"),
    hidden=LAST_CHANGE_COLUMNS,
    unknown={
        "nk_seller_id": NOT_APPLICABLE,
        "seller_city": NOT_APPLICABLE,
        "seller_state": "NA",
        "seller_zip_code_prefix": "00000",
    },
    source=MemberSource(
        extracts.SELLERS,
        {
            "nk_seller_id": "seller_id",
            "seller_city": "seller_city",
            "seller_state": "seller_state",
            "seller_zip_code_prefix": "seller_zip_code_prefix",
        },
    ),
    feed=MemberSource(
        extracts.PROFILE_UPDATES,
        {
            "nk_seller_id": "profile_id",
            "seller_city": "city",
            "seller_state": "state",
            "seller_zip_code_prefix": "zip_code_prefix",
        },
        where="profile_type = 'seller'",
    ),
)

# Product listing and size attributes, mapped from warehouse column to source column.
PRODUCT_MEASURES = {
    "product_name_length": "product_name_lenght",
    "product_description_length": "product_description_lenght",
    "product_photos_qty": "product_photos_qty",
    "product_weight_g": "product_weight_g",
    "product_length_cm": "product_length_cm",
    "product_height_cm": "product_height_cm",
    "product_width_cm": "product_width_cm",
}
_PRODUCT_COLUMNS = {
    "nk_product_id": "product_id",
    "category_name": "product_category_name",
    **PRODUCT_MEASURES,
}

PRODUCT = Dimension(
    "dw",
    "dim_produto",
    {
        "sk_produto": "bigint",
        "nk_product_id": "string",
        "category_name": "string",
        "category_name_english": "string",
        **dict.fromkeys(PRODUCT_MEASURES, "int"),
    },
    key=("nk_product_id",),
    partition=_key_range_partition("sk_produto"),
    hidden=LAST_CHANGE_COLUMNS,
    unknown={
        "nk_product_id": NOT_APPLICABLE,
        "category_name": "sem_categoria",
        "category_name_english": "unknown",
    },
    source=MemberSource(extracts.PRODUCTS, _PRODUCT_COLUMNS),
    feed=MemberSource(extracts.PRODUCT_UPDATES, _PRODUCT_COLUMNS),
)

GEOGRAPHY = Dimension(
    "dw",
    "dim_geografia",
    {
        "sk_geografia": "bigint",
        "zip_code_prefix": "string",
        "city": "string",
        "state": "string",
        "latitude": "decimal(15,10)",
        "longitude": "decimal(15,10)",
    },
    key=("zip_code_prefix",),
    unknown={"zip_code_prefix": "00000", "city": NOT_APPLICABLE, "state": "NA"},
    source=MemberSource(
        extracts.GEOLOCATION,
        {
            "zip_code_prefix": "geolocation_zip_code_prefix",
            "city": "geolocation_city",
            "state": "geolocation_state",
            "latitude": "geolocation_lat",
            "longitude": "geolocation_lng",
            "line": "geolocation_line",
        },
    ),
)

FACT = Table(
    "dw",
    "fato_vendas",
    {
        "sk_venda": "bigint",
        "sk_data_compra": "int",
        "sk_data_entrega": "int",
        "sk_cliente": "bigint",
        "sk_produto": "bigint",
        "sk_vendedor": "bigint",
        "sk_status_pedido": "bigint",
        "sk_pagamento": "bigint",
        "sk_geografia_cliente": "bigint",
        "sk_geografia_vendedor": "bigint",
        "nk_order_id": "string",
        "order_item_id": "int",
        "preco": "decimal(10,2)",
        "valor_frete": "decimal(10,2)",
        "valor_pagamento": "decimal(10,2)",
        "qtd_parcelas": "int",
        "review_score": "int",
        "dias_entrega_estimado": "int",
        "dias_entrega_real": "int",
        "flag_entrega_atrasada": "boolean",
    },
    key=("nk_order_id", "order_item_id"),
    partition=Partition("purchase_month", lambda: expr("sk_data_compra div 100")),
)

FOREIGN_KEYS = {
    "sk_data_compra": CALENDAR,
    "sk_data_entrega": CALENDAR,
    "sk_cliente": CUSTOMER,
    "sk_produto": PRODUCT,
    "sk_vendedor": SELLER,
    "sk_status_pedido": ORDER_STATUS,
    "sk_pagamento": PAYMENT_TYPE,
    "sk_geografia_cliente": GEOGRAPHY,
    "sk_geografia_vendedor": GEOGRAPHY,
}

# The fact table's geography keys are looked up by customer and seller postal prefix.
POSTAL_PREFIX = {CUSTOMER: "customer_zip_code_prefix", SELLER: "seller_zip_code_prefix"}
GEOGRAPHY_KEY = {CUSTOMER: "sk_geografia_cliente", SELLER: "sk_geografia_vendedor"}

STAGING = (STAGED_ITEMS, STAGED_ORDERS, STAGED_PAYMENTS, STAGED_REVIEWS)
STATIC_DIMENSIONS = (CALENDAR, ORDER_STATUS, PAYMENT_TYPE)
SOURCED_DIMENSIONS = (CUSTOMER, SELLER, PRODUCT, GEOGRAPHY)
DIMENSIONS = (*STATIC_DIMENSIONS, *SOURCED_DIMENSIONS)
STAR_SCHEMA_TABLES = (*DIMENSIONS, FACT)
