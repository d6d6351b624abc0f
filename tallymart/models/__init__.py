"""Statistical models of the marketplace. Like reports, each takes a SparkSession and a folder."""

from tallymart.models.catalogue import impute_product_category
from tallymart.models.demand import forecast_category_demand
from tallymart.models.freight import fit_freight_model
from tallymart.models.hubs import delivery_hub_placement
from tallymart.models.orders import (
    predict_delivery_days,
    predict_late_delivery,
    predict_low_review,
)

__all__ = [
    "delivery_hub_placement",
    "fit_freight_model",
    "forecast_category_demand",
    "impute_product_category",
    "predict_delivery_days",
    "predict_late_delivery",
    "predict_low_review",
]
