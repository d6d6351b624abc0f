"""Test every report and quality check against hand-calculated results for a four-order dataset."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from tallymart import quality, reports
from tallymart.schema import extracts
from tests.odd_rows import make_change
from tests.support import assert_same_rows, list_sql_queries, write_extracts


def at(*times):
    return [time and f"2018-{time}:00" for time in times]


# Synthetic test data. Order A is delivered late and B on time. C is in transit, with an unknown
# product, an approval before its purchase and a malformed estimated delivery date. D falls outside
# the date dimension's range.
SAMPLE_EXTRACTS = {
    extracts.ORDERS: [
        ("A", "c1", "delivered", *at("01-30 10:00", "01-30 11:00", "01-31 11:00"))
        + (*at("02-02 11:00", "02-01 00:00"),),
        ("B", "c2", "delivered", *at("02-01 10:00", "02-01 12:00", "02-01 18:00"))
        + (*at("02-02 18:00", "02-06 00:00"),),
        ("C", "c3", "shipped", *at("02-01 12:00", "02-01 11:59", None, None), "soon"),
        ("D", "c1", "canceled", "2020-01-01 10:00:00"),
    ],
    extracts.ORDER_ITEMS: [
        ("A", "1", "p1", "s1", *at("01-31 00:00"), "60", "10"),
        ("A", "2", "p2", "s2", *at("01-31 00:00"), "30", "5"),
        ("B", "1", "p1", "s1", *at("02-02 00:00"), "10", "4"),
        ("B", "2", "p2", "s1", *at("02-02 00:00"), "20", "2.01"),
        ("C", "1", "p9", "s1", *at("02-02 00:00"), "5", "1"),
        ("D", "1", "p1", "s1", *at("02-02 00:00"), "7", "1"),
    ],
    extracts.ORDER_PAYMENTS: [
        ("A", "1", "credit_card", "3", "80"),
        ("A", "2", "voucher", "1", "20"),
        ("B", "1", "pix", "1", "36"),
    ],
    extracts.ORDER_REVIEWS: [("r1", "A", "2"), ("r1", "A", "2"), ("r2", "B", "5")],
    extracts.CUSTOMERS: [
        ("c1", "ana", "1000", "sp", "SP"),
        ("c2", "ana", "20000", "rio", "RJ"),
        ("c3", "bia", "20000", "rio", "SP"),
        ("c4", "caio", "1000", "sp", "SPX"),
    ],
    extracts.SELLERS: [("s1", "1000", "sp", "SP"), ("s2", "99999", None, "SP")],
    extracts.PRODUCTS: [("p1", "velas", 1, 2, 3, 4, 5, 6, 7), ("p2", "redes")],
    # The two prefixes lie three degrees apart on the equator, which is 333.58 km.
    extracts.GEOLOCATION: [
        (1, "01000", 0.0, 0.0, "São Paulo", "SP"),
        (2, "01000", 0.0, 0.0, "sao paulo", "SP"),
        (3, "01000", 0.0, 0.0, "Osasco", "SP"),
        (4, "20000", 0.0, 3.0, "Rio", "RJ"),
    ],
    extracts.CATEGORY_TRANSLATION: [("velas", "candles")],
    extracts.PROFILE_UPDATES: [make_change(1, 1, 10, "customer", "c3", "ana")],
    extracts.PRODUCT_UPDATES: [make_change(1, 1, 10, "p2", "velas")],
}

MONEY = "decimal(20,2)"
MEAN = "decimal(10,2)"
DAYS = "decimal(10,1)"
PERCENT = "decimal(5,2)"

# Per query: schema DDL, expected rows ("-" for null) and an optional filter for large results.
EXPECTED = {
    "allocate_payments_exact": (
        f"nk_order_id string, order_item_id int, allocated {MONEY}",
        "A, 1, 66.67 | A, 2, 33.33 | B, 1, 12 | B, 2, 24 | C, 1, -",
    ),
    "canonical_city_names": (
        "zip_code_prefix string, city string, city_rows long, total_rows long, name_count long",
        "01000, São Paulo, 2, 3, 2 | 20000, Rio, 1, 1, 1",
    ),
    "category_revenue_concentration": (
        f"""categoria string, position int, receita_total {MONEY}, cumulative_revenue {MONEY},
        revenue_share double, cumulative_share double""",
        "velas, 1, 70, 70, 0.58333333, 0.58333333 | redes, 2, 50, 120, 0.41666667, 1",
    ),
    "customer_cohort_retention": (
        f"""cohort_month date, months_since int, active_persons long, cohort_size long,
        pct_active {PERCENT}""",
        "2018-01-01, 0, 1, 1, 100 | 2018-01-01, 1, 1, 1, 100 | 2018-02-01, 0, 1, 1, 100",
    ),
    "customer_identity_groups": (
        "customer_unique_id string, master_id string, group_size long, customer_ids long",
        "ana, ana, 2, 3 | bia, ana, 2, 3",
    ),
    "customer_rfm_scores": (
        f"""customer_unique_id string, recency_days int, order_count long, revenue {MONEY},
        recency_score int, frequency_score int, monetary_score int""",
        "ana, 0, 2, 120, 1, 3, 3 | bia, 0, 1, 5, 1, 1, 1",
    ),
    "daily_sales_spikes": (
        "sale_date date, order_count long, baseline double, is_spike boolean",
        "2018-01-30, 1, -, no | 2018-01-31, 0, -, no | 2018-02-01, 2, -, no",
    ),
    "dashboard_cube": (
        f"""rolled_up int, ano int, categoria string, estado string, qtd_pedidos long,
        qtd_itens long, receita_total {MONEY}, frete_total {MONEY}""",
        """5, -, velas, -, 2, 2, 70, 14 | 5, -, redes, -, 2, 2, 50, 7.01
        | 5, -, sem_categoria, -, 1, 1, 5, 1 | 7, -, -, -, 3, 5, 125, 22.01""",
        "rolled_up IN (5, 7)",
    ),
    "dim_product_enriched": (
        """sk_produto long, nk_product_id string, category_name string,
        category_name_english string, product_name_length int, product_description_length int,
        product_photos_qty int, product_weight_g int, product_length_cm int,
        product_height_cm int, product_width_cm int""",
        """-1, N/A, sem_categoria, unknown, -, -, -, -, -, -, -
        | 1, p2, redes, unknown, -, -, -, -, -, -, -
        | 2, p1, velas, candles, 1, 2, 3, 4, 5, 6, 7""",
    ),
    "freight_by_distance": (
        f"band_km int, item_count long, mean_freight {MEAN}, mean_days {DAYS}",
        "0, 1, 10, 3 | 250, 3, 2.34, 1 | -, 1, 5, 3",
    ),
    "join_date_roles": (
        f"""ano_compra int, mes_compra int, ano_entrega int, mes_entrega int,
        dia_semana_entrega string, qtd_itens long, receita_total {MONEY}""",
        """2018, 1, 2018, 2, Sexta-feira, 2, 90 | 2018, 2, 2018, 2, Sexta-feira, 2, 30
        | 2018, 2, 1900, 1, N/A, 1, 5""",
    ),
    "late_delivery_by_seller": (
        f"""estado_vendedor string, vendedor string, itens_entregues long, itens_atrasados long,
        pct_atraso {PERCENT}, dias_entrega_medio {DAYS}, dias_estimado_medio {DAYS}""",
        "SP, s1, 3, 1, 33.33, 1.7, 4 | SP, s2, 1, 1, 100, 3, 2",
    ),
    "late_delivery_by_state": (
        f"""estado_vendedor string, vendedores long, itens_entregues long, itens_atrasados long,
        pct_atraso {PERCENT}""",
        "SP, 2, 4, 2, 50",
    ),
    "monthly_sales": (
        f"""ano int, mes int, nome_mes string, mes_referencia date, qtd_pedidos long,
        qtd_itens long, receita_total {MONEY}, ticket_medio_item {MEAN}""",
        """2018, 1, Janeiro, 2018-01-01, 1, 2, 90, 45
        | 2018, 2, Fevereiro, 2018-02-01, 2, 3, 35, 11.67""",
    ),
    "monthly_sales_growth": (
        f"""mes_referencia date, qtd_pedidos long, receita_total {MONEY},
        cumulative_revenue {MONEY}, growth_on_month double, growth_on_year double""",
        "2018-01-01, 1, 90, 90, -, - | 2018-02-01, 2, 35, 125, 0.38888889, -",
    ),
    "nearest_seller_distance": (
        "customer_prefix string, customer_count long, seller_prefix string, distance_km double",
        "01000, 1, 01000, 0 | 20000, 2, 01000, 333.58477993",
    ),
    "open_orders_backlog": (
        "backlog_date date, customer_state string, open_orders long, overdue_orders long",
        "2018-01-30, SP, 1, 0 | 2018-01-31, SP, 1, 0 | 2018-02-01, SP, 2, 1 | 2018-02-01, RJ, 1, 0",
    ),
    "order_payment_summary": (
        f"""order_id string, payment_rows long, valor_total {MONEY}, qtd_parcelas int,
        tipo_pagamento string, sk_pagamento long""",
        "A, 2, 100, 3, credit_card, 1 | B, 1, 36, 1, pix, -1",
    ),
    "order_rollup": (
        f"""nk_order_id string, qtd_itens long, total_preco {MONEY}, total_frete {MONEY},
        total_pagamento {MONEY}, qtd_parcelas int, review_score int""",
        "A, 2, 90, 15, 100, 3, 2 | B, 2, 30, 6.01, 36, 1, 5 | C, 1, 5, 1, -, -, -",
    ),
    "orders_freight_by_state": (
        f"""estado string, qtd_pedidos long, qtd_itens long, receita_total {MONEY},
        frete_medio {MEAN}, ticket_medio_item {MEAN}""",
        "SP, 2, 3, 95, 5.33, 31.67 | RJ, 1, 2, 30, 3.01, 15",
    ),
    "payment_mix": (
        f"""mes_referencia date, tipo_pagamento string, order_count long, pct_orders {PERCENT},
        paid_total {MONEY}, mean_instalments {DAYS}""",
        "2018-01-01, credit_card, 1, 100, 100, 3 | 2018-02-01, N/A, 2, 100, 36, 1",
    ),
    "peak_month": (
        f"mes_referencia date, qtd_pedidos long, qtd_itens long, receita_total {MONEY}",
        "2018-02-01, 2, 3, 35",
    ),
    "products_bought_together": (
        """product_a string, product_b string, pair_orders long, orders_a long, orders_b long,
        lift double""",
        "p1, p2, 2, 2, 2, 1",
    ),
    "restate_category_revenue": (
        f"""categoria string, items_before long, items_after long, revenue_before {MONEY},
        revenue_after {MONEY}, revenue_change {MONEY}""",
        "velas, 2, 4, 70, 120, 50 | redes, 2, 0, 50, 0, -50",
    ),
    "revenue_by_category": (
        f"""categoria string, itens_vendidos long, pedidos long, receita_total {MONEY},
        ticket_medio_item {MEAN}""",
        "velas, 2, 2, 70, 35 | redes, 2, 2, 50, 25",
    ),
    "review_delivery_correlation": (
        "period string, order_count long, corr_days double, corr_late double",
        "2018, 2, -1, -1 | all, 2, -1, -1",
    ),
    "review_vs_delivery": (
        f"""nota int, qtd_avaliacoes long, dias_entrega_medio {DAYS}, dias_estimado_medio {DAYS},
        pct_atraso {PERCENT}""",
        "2, 2, 3, 2, 100 | 5, 2, 1, 5, 0",
    ),
    "sales_by_status_and_payment": (
        f"""descricao_status string, descricao_pagamento string, qtd_pedidos long,
        receita_total {MONEY}""",
        """Entregue, Cartão de Crédito, 1, 90 | Entregue, Não Aplicável, 1, 30
        | Enviado, Não Aplicável, 1, 5""",
    ),
    "sales_by_weekday": (
        f"""ano int, trimestre int, dia_semana string, flag_fim_semana boolean, qtd_pedidos long,
        qtd_itens long, receita_total {MONEY}""",
        "2018, 1, Terça-feira, no, 1, 2, 90 | 2018, 1, Quinta-feira, no, 2, 3, 35",
    ),
    "seller_scorecard": (
        f"""seller_id string, seller_state string, order_count long, item_count long,
        canceled_items long, revenue {MONEY}, late_handovers long, mean_score double,
        state_rank long""",
        "s1, SP, 3, 4, 0, 95, 1, 3.5, 1 | s2, SP, 1, 1, 0, 30, 1, 2, 2",
    ),
    "shipping_lane_bottlenecks": (
        """seller_state string, customer_state string, item_count long, late_items long,
        approval_hours double, handling_hours double, transit_hours double, p90_days int""",
        "SP, SP, 2, 2, 1, 24, 48, 3 | SP, RJ, 2, 0, 2, 6, 24, 1",
    ),
    "top_categories": (
        f"""ranked_by string, position int, categoria string, itens_vendidos long,
        receita_total {MONEY}""",
        """receita_total, 1, velas, 2, 70 | receita_total, 2, redes, 2, 50
        | itens_vendidos, 1, redes, 2, 50 | itens_vendidos, 2, velas, 2, 70""",
    ),
    "top_products_per_category": (
        f"categoria string, position int, product_id string, item_count long, revenue {MONEY}",
        "velas, 1, p1, 2, 70 | redes, 1, p2, 2, 50",
    ),
    "top_states": (
        f"ranked_by string, position int, estado string, qtd_pedidos long, frete_medio {MEAN}",
        """qtd_pedidos, 1, SP, 2, 5.33 | qtd_pedidos, 2, RJ, 1, 3.01
        | frete_medio, 1, SP, 2, 5.33 | frete_medio, 2, RJ, 1, 3.01""",
    ),
    "unique_customers": (
        f"""customer_unique_id string, customer_ids long, order_count long, revenue {MONEY},
        first_purchase date, last_purchase date, is_repeat boolean""",
        "ana, 2, 2, 120, 2018-01-30, 2018-02-01, yes | bia, 1, 1, 5, 2018-02-01, 2018-02-01, no",
    ),
    "check_code_domains": (
        "column_name string, code string, row_count long, listed boolean",
        """order_status, delivered, 2, yes | order_status, shipped, 1, yes
        | order_status, canceled, 1, yes | payment_type, credit_card, 1, yes
        | payment_type, voucher, 1, yes | payment_type, pix, 1, no""",
        "row_count > 0",
    ),
    "check_foreign_keys": (
        "key_column string, checked_rows long, orphan_rows long, orphan_keys long",
        "sk_data_compra, 6, 1, 1 | sk_produto, 6, 0, 0",
        "orphan_rows > 0 OR key_column = 'sk_produto'",
    ),
    "check_missing_values": (
        """table_name string, column_name string, row_count long, missing long, required boolean,
        passed boolean""",
        "raw_sellers, seller_id, 2, 0, yes, yes | raw_sellers, seller_city, 2, 1, no, yes",
        "table_name = 'raw_sellers' AND (required OR missing > 0)",
    ),
    "check_order_timeline": (
        "order_id string, rule string, seconds_early long",
        "C, approval_before_purchase, 60",
    ),
    "check_postal_states": (
        "dimension string, member_state string, area_state string, members long, prefixes long",
        "dim_cliente, SP, RJ, 1, 1",
    ),
    "check_source_references": (
        "reference string, child_rows long, null_rows long, orphan_rows long, orphan_values long",
        """item_product, 6, 0, 1, 1 | product_translation, 2, 0, 1, 1
        | seller_geolocation, 2, 0, 1, 1""",
        "orphan_rows > 0",
    ),
    "check_unique_keys": (
        "table_name string, key_1 string, key_2 string, row_count long, distinct_rows long",
        "raw_order_reviews, r1, -, 2, 1",
    ),
    "check_value_bounds": (
        "table_name string, column_name string, row_key string, actual_size int, max_size int",
        "raw_customers, customer_state, c4, 3, 2",
    ),
    "check_value_formats": (
        "table_name string, column_name string, bad_value string, row_count long",
        "raw_orders, order_estimated_delivery_date, soon, 1",
    ),
    "reconcile_payments": (
        f"""order_id string, item_count long, paid {MONEY}, allocated {MONEY}, difference {MONEY},
        verdict string""",
        "A, 2, 100, 100, 0, exact | B, 2, 36, 36, 0, exact | C, 1, -, -, -, no_payment",
    ),
    "unknown_key_counts": (
        "key_column string, unknown_facts long, total_facts long",
        """sk_data_entrega, 1, 5 | sk_produto, 1, 5 | sk_pagamento, 3, 5
        | sk_geografia_vendedor, 1, 5""",
        "unknown_facts > 0",
    ),
}

TYPE_PARSERS = {
    "string": str,
    "integer": int,
    "long": int,
    "double": float,
    "decimal": Decimal,
    "date": date.fromisoformat,
    "boolean": {"yes": True, "no": False}.__getitem__,
}
PACKAGES = {
    name: pkg for pkg in (reports, quality) for name in list_sql_queries(pkg.__name__)
}


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("four_orders"), SAMPLE_EXTRACTS)


@pytest.mark.parametrize("name", PACKAGES)
def test_query_returns_expected_schema_and_rows(spark, market, name):
    schema_ddl, rows, *filters = EXPECTED[name]
    schema = StructType.fromDDL(schema_ddl)
    result = getattr(PACKAGES[name], name)(spark, market)
    assert result.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]
    parsers = [TYPE_PARSERS[field.dataType.typeName()] for field in schema]
    expected = [
        [
            None if text == "-" else parse(text)
            for parse, text in zip(parsers, row.split(", "))
        ]
        for row in map(str.strip, rows.split("|"))
    ]
    assert_same_rows(result.filter(*filters or ["true"]).collect(), expected)
