"""Reports. Each takes a SparkSession and a folder, and returns a DataFrame.

The folder contains either a loaded warehouse or raw extracts. A few reports only support extracts
because they need data the warehouse does not store, such as raw geolocation points or change feeds.
"""

from tallymart.reports.business import (
    late_delivery_by_seller,
    late_delivery_by_state,
    monthly_sales,
    orders_freight_by_state,
    peak_month,
    revenue_by_category,
    review_vs_delivery,
    top_categories,
    top_states,
)
from tallymart.reports.customers import (
    customer_cohort_retention,
    customer_identity_groups,
    customer_rfm_scores,
    unique_customers,
)
from tallymart.reports.delivery import (
    freight_by_distance,
    open_orders_backlog,
    review_delivery_correlation,
    seller_scorecard,
    shipping_lane_bottlenecks,
)
from tallymart.reports.geography import (
    canonical_city_names,
    geography_median_points,
    nearest_seller_distance,
)
from tallymart.reports.payments import (
    allocate_payments_exact,
    order_payment_summary,
    order_rollup,
    payment_mix,
    sales_by_status_and_payment,
)
from tallymart.reports.products import (
    category_revenue_concentration,
    dim_product_enriched,
    products_bought_together,
    restate_category_revenue,
    top_products_per_category,
)
from tallymart.reports.summaries import (
    approx_delivery_percentiles,
    approx_distinct_rollup,
    approx_heavy_hitters,
    dashboard_cube,
)
from tallymart.reports.trends import (
    daily_sales_spikes,
    join_date_roles,
    monthly_sales_growth,
    sales_by_weekday,
)

__all__ = [
    "allocate_payments_exact",
    "approx_delivery_percentiles",
    "approx_distinct_rollup",
    "approx_heavy_hitters",
    "canonical_city_names",
    "category_revenue_concentration",
    "customer_cohort_retention",
    "customer_identity_groups",
    "customer_rfm_scores",
    "daily_sales_spikes",
    "dashboard_cube",
    "dim_product_enriched",
    "freight_by_distance",
    "geography_median_points",
    "join_date_roles",
    "late_delivery_by_seller",
    "late_delivery_by_state",
    "monthly_sales",
    "monthly_sales_growth",
    "nearest_seller_distance",
    "open_orders_backlog",
    "order_payment_summary",
    "order_rollup",
    "orders_freight_by_state",
    "payment_mix",
    "peak_month",
    "products_bought_together",
    "restate_category_revenue",
    "revenue_by_category",
    "review_delivery_correlation",
    "review_vs_delivery",
    "sales_by_status_and_payment",
    "sales_by_weekday",
    "seller_scorecard",
    "shipping_lane_bottlenecks",
    "top_categories",
    "top_products_per_category",
    "top_states",
    "unique_customers",
]
