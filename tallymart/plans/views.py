"""The five business views, defined in Spark SQL so they can be published to SQL clients.

No view filters on order status, revenue excludes freight, and all averages are per item. The
``{sales}`` placeholder is the fact table joined to the known members of the view's dimension.
"""

from __future__ import annotations

from dataclasses import dataclass

from tallymart.functions.dates import MONTHS
from tallymart.functions.money import TOTAL, mean_sql, percent_sql
from tallymart.schema.tables import CUSTOMER, PRODUCT, SELLER, Dimension

MEASURES = {
    "items": "count(*)",
    "orders": "count(DISTINCT nk_order_id)",
    "revenue": f"cast(sum(preco) AS {TOTAL})",
    "mean_price": mean_sql("preco", 2),
    "mean_freight": mean_sql("valor_frete", 2),
    "mean_days": mean_sql("dias_entrega_real", 1),
    "mean_promised_days": mean_sql("dias_entrega_estimado", 1),
    "late_items": "count_if(flag_entrega_atrasada)",
    "late_percent": percent_sql("count_if(flag_entrega_atrasada)", "count(*)"),
}


@dataclass(frozen=True)
class BusinessView:
    name: str
    template: str
    dimension: Dimension | None = None

    def sql(self, sales: str) -> str:
        return self.template.format(sales=sales, **MEASURES)


CATEGORY_REVENUE = BusinessView(
    "vw_receita_categoria",
    """
    SELECT category_name AS categoria, {items} AS itens_vendidos, {orders} AS pedidos,
           {revenue} AS receita_total, {mean_price} AS ticket_medio_item
    FROM {sales}
    GROUP BY ALL
    ORDER BY receita_total DESC NULLS FIRST, categoria
    """,
    PRODUCT,
)

STATE_ORDERS = BusinessView(
    "vw_estado_pedidos_frete",
    """
    SELECT customer_state AS estado, {orders} AS qtd_pedidos, {items} AS qtd_itens,
           {revenue} AS receita_total, {mean_freight} AS frete_medio,
           {mean_price} AS ticket_medio_item
    FROM {sales}
    GROUP BY ALL
    ORDER BY qtd_pedidos DESC, estado
    """,
    CUSTOMER,
)

# The date key encodes the year and month, so no join to the date dimension is needed.
MONTHLY_SALES = BusinessView(
    "vw_vendas_tempo",
    f"""
    SELECT int(month div 100) AS ano, int(month % 100) AS mes,
           elt(mes, {", ".join(map(repr, MONTHS))}) AS nome_mes,
           make_date(ano, mes, 1) AS mes_referencia, * EXCEPT (month)
    FROM (
        SELECT sk_data_compra div 100 AS month, {{orders}} AS qtd_pedidos, {{items}} AS qtd_itens,
               {{revenue}} AS receita_total, {{mean_price}} AS ticket_medio_item
        FROM {{sales}}
        GROUP BY ALL
    )
    ORDER BY mes_referencia
    """,
)

SELLER_LATENESS = BusinessView(
    "vw_atraso_entrega",
    """
    SELECT seller_state AS estado_vendedor, nk_seller_id AS vendedor, {items} AS itens_entregues,
           {late_items} AS itens_atrasados, {late_percent} AS pct_atraso,
           {mean_days} AS dias_entrega_medio, {mean_promised_days} AS dias_estimado_medio
    FROM {sales}
    WHERE dias_entrega_real IS NOT NULL
    GROUP BY ALL
    """,
    SELLER,
)

SCORE_DELIVERY = BusinessView(
    "vw_review_prazo",
    """
    SELECT review_score AS nota, {items} AS qtd_avaliacoes, {mean_days} AS dias_entrega_medio,
           {mean_promised_days} AS dias_estimado_medio, {late_percent} AS pct_atraso
    FROM {sales}
    WHERE dias_entrega_real IS NOT NULL AND review_score IS NOT NULL
    GROUP BY ALL
    ORDER BY nota
    """,
)

ALL = (CATEGORY_REVENUE, STATE_ORDERS, MONTHLY_SALES, SELLER_LATENESS, SCORE_DELIVERY)
