"""Order outcome models: late delivery, delivery time and low review score.

Models are trained on orders that were both purchased and delivered before a cutoff date, and score
orders purchased on or after it. The actual outcome is returned alongside each prediction, so every
run is also a backtest on held-out orders.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    expr,
    isnotnull,
    min_by,
    when,
)

from tallymart.functions.dates import seconds_between
from tallymart.plans.lookups import ROUTE_LOOKUPS, route_distance_km
from tallymart.plans.marketplace import Marketplace, open_marketplace
from tallymart.plans.transactions import ORDER_KEY
from tallymart.session import cached, materialize, run_concurrently, scratch_path

CUTOFF = date(2018, 4, 1)

# Pseudo-count that shrinks the mean handling time of low-volume sellers towards the global mean.
PRIOR_ORDERS = 2

# Features are clipped so that outliers (an estimate in 2099, a bad coordinate) cannot skew a fit.
PURCHASE_FEATURES = {
    "promised_days": "if(dias_entrega_estimado BETWEEN 0 AND 90, dias_entrega_estimado, NULL)",
    "has_promise": "int(promised_days IS NOT NULL)",
    "distance": "if(distance_km > 4000, 4000, distance_km) / 1000",
    "pays_by_slip": "int(tipo_pagamento <=> 'boleto')",
    "holiday_season": "int(month(purchase_date) >= 11)",
    "basket": "ln(item_count)",
}
DELIVERY_FEATURES = {
    "arrived_late": "int(was_late)",
    "days_taken": "least(greatest(dias_entrega_real, 0), 60)",
    "days_over": "ln(1 + greatest(dias_entrega_real - dias_entrega_estimado, 0))",
    "basket": "ln(item_count)",
}


@dataclass(frozen=True)
class Outcome:
    """Specification of a prediction target.

    ``label`` and ``features`` are SQL expressions over ``order_profiles``. ``answer`` is the
    expression that converts the ``fitted`` value into the final prediction.
    """

    name: str
    label: str
    family: str
    features: dict[str, str]
    answer: str = "fitted"


LATENESS = Outcome("late_delivery", "double(was_late)", "binomial", PURCHASE_FEATURES)
LOW_SCORE = Outcome(
    "low_review", "double(review_score <= 2)", "binomial", DELIVERY_FEATURES
)
# Least squares on the log scale approximates the median, which minimizes absolute error.
DURATION = Outcome(
    "delivery_days",
    "log1p(greatest(dias_entrega_real, 0))",
    "gaussian",
    PURCHASE_FEATURES,
    answer="if(fitted < 0, 0, expm1(fitted))",
)


@dataclass(frozen=True)
class OrderModel:
    """A fitted pipeline and the per-seller handling time statistics it uses as a feature.

    The statistics grow with the number of sellers, so they are joined from a separate table rather
    than embedded in the pipeline.
    """

    pipeline: PipelineModel
    sellers: DataFrame

    @classmethod
    def fit(cls, orders: DataFrame, outcome: Outcome) -> OrderModel:
        orders = orders.withColumn("label", expr(outcome.label)).dropna(subset="label")
        seller_stats = materialize(
            orders.groupBy("nk_seller_id").agg(
                count("handling_days").alias("seller_orders"),
                F.sum("handling_days").alias("seller_days"),
            )
        )
        # Leave-one-out to avoid leakage: an order's own handling time is not used when scoring.
        train_df = orders.join(seller_stats, "nk_seller_id", "left").withColumns(
            {
                "seller_orders": expr("seller_orders - int(handling_days IS NOT NULL)"),
                "seller_days": expr("seller_days - coalesce(handling_days, 0)"),
            }
        )
        return cls(_fit_pipeline(train_df, outcome), seller_stats)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OrderModel:
        return cls(
            PipelineModel.load(f"{path}/pipeline"),
            spark.read.parquet(f"{path}/sellers"),
        )

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        run_concurrently(
            self.sellers.sparkSession,
            lambda: self.pipeline.save(f"{path}/pipeline"),
            lambda: self.sellers.write.parquet(f"{path}/sellers"),
        )

    def score(self, orders: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to rows from ``order_profiles``."""
        return self.pipeline.transform(
            orders.join(self.sellers, "nk_seller_id", "left")
        )


def order_profiles(market: Marketplace) -> DataFrame:
    """Return one row per order that has fact rows, using the first item's seller as its origin."""
    items = market.items()
    baskets = items.groupBy(ORDER_KEY).agg(
        count("*").alias("item_count"),
        min_by("nk_seller_id", "order_item_id").alias("nk_seller_id"),
    )
    orders = market.with_payments(market.calendar_orders().join(baskets, ORDER_KEY))
    handling_days = seconds_between("approved_at", "handed_over_at") / 86400
    return market.attach(orders, *ROUTE_LOOKUPS).select(
        ORDER_KEY,
        "nk_seller_id",
        "item_count",
        "tipo_pagamento",
        route_distance_km().alias("distance_km"),
        "purchase_date",
        "dias_entrega_estimado",
        "dias_entrega_real",
        when(isnotnull("delivered_at"), col("flag_entrega_atrasada")).alias("was_late"),
        when(handling_days.between(0, 30), handling_days).alias("handling_days"),
    )


def predict_late_delivery(
    spark: SparkSession, folder: str, target: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict late delivery probability at purchase time. Saves the model to ``target``."""
    predictions = _backtest(
        order_profiles(open_marketplace(spark, folder)), LATENESS, cutoff, target
    )
    return predictions.select(
        ORDER_KEY, "was_late", col("prediction").alias("late_probability")
    )


def predict_delivery_days(
    spark: SparkSession, folder: str, target: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict days to delivery at purchase time. Saves the model to ``target``."""
    predictions = _backtest(
        order_profiles(open_marketplace(spark, folder)), DURATION, cutoff, target
    )
    column_mapping = {
        "dias_entrega_real": "actual_days",
        "prediction": "predicted_days",
    }
    return predictions.select(ORDER_KEY, *column_mapping).withColumnsRenamed(
        column_mapping
    )


def predict_low_review(
    spark: SparkSession, folder: str, target: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability of a review score <= 2 at delivery. Saves the model to ``target``."""
    market = open_marketplace(spark, folder)
    delivered_orders = market.with_scores(order_profiles(market)).filter(
        "dias_entrega_real IS NOT NULL"
    )
    predictions = _backtest(delivered_orders, LOW_SCORE, cutoff, target)
    return predictions.selectExpr(
        ORDER_KEY, "review_score <= 2 AS was_low", "prediction AS low_probability"
    )


def score_orders(
    spark: SparkSession, folder: str, model_path: str, since: date
) -> DataFrame:
    """Score orders purchased on or after ``since`` with the model saved at ``model_path``."""
    orders = order_profiles(open_marketplace(spark, folder)).filter(
        col("purchase_date") >= since
    )
    return (
        OrderModel.load(spark, model_path).score(orders).select(ORDER_KEY, "prediction")
    )


def _backtest(
    profiles: DataFrame, outcome: Outcome, cutoff: date, target: str | None
) -> DataFrame:
    orders = materialize(profiles)
    is_holdout = col("purchase_date") >= cutoff
    delivered_before_cutoff = date_add("purchase_date", "dias_entrega_real") < cutoff
    model = OrderModel.fit(
        orders.filter(~is_holdout & delivered_before_cutoff), outcome
    )
    model.save(target or scratch_path(orders.sparkSession, f"{outcome.name}_model"))
    return model.score(orders.filter(is_holdout))


def _fit_pipeline(train_df: DataFrame, outcome: Outcome) -> PipelineModel:
    feature_exprs = [f"{sql} AS {name}" for name, sql in outcome.features.items()]
    summary = (
        train_df.selectExpr("*", *feature_exprs)
        .agg(
            (F.min("label") < F.max("label")).alias("varies"),
            *[
                avg(name).alias(name)
                for name in ("label", "handling_days", *outcome.features)
            ],
        )
        .first()
    )
    prediction_expr = f"{outcome.answer} AS prediction"
    if not summary.varies:
        fallback = 0 if outcome.family == "binomial" else "NULL"
        constant = fallback if summary.label is None else summary.label
        return PipelineModel(
            [_add_columns_transformer(f"double({constant}) AS fitted", prediction_expr)]
        )

    # Impute missing features with the training set mean.
    inputs = {
        f"{f}_input": f"coalesce({f}, {summary[f] or 0})" for f in outcome.features
    }
    inputs["seller_input"] = (
        f"(coalesce(seller_days, 0) + {PRIOR_ORDERS * (summary.handling_days or 0)})"
        f" / (coalesce(seller_orders, 0) + {PRIOR_ORDERS})"
    )
    stages = [
        _add_columns_transformer(
            *feature_exprs,
            *[f"double({sql}) AS {name}" for name, sql in inputs.items()],
        ),
        VectorAssembler(inputCols=list(inputs), outputCol="features"),
    ]
    estimator = GeneralizedLinearRegression(
        family=outcome.family, regParam=1e-3, tol=1e-3, predictionCol="fitted"
    )
    with cached(
        PipelineModel(stages).transform(train_df).select("label", "features")
    ) as features_df:
        return PipelineModel(
            [
                *stages,
                estimator.fit(features_df),
                _add_columns_transformer(prediction_expr),
            ]
        )


def _add_columns_transformer(*exprs: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")
