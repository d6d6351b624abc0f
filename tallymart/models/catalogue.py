"""Imputation of missing product categories."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    isnotnull,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from tallymart.operators.joins import union_all
from tallymart.plans.marketplace import open_marketplace
from tallymart.schema.tables import PRODUCT, PRODUCT_MEASURES
from tallymart.session import run_concurrently


def impute_product_category(
    spark: SparkSession, folder: str, num_folds: int = 3
) -> DataFrame:
    """Predict each product's category from size and listing features with Gaussian naive Bayes.

    Products are hashed into folds by id, and each fold is scored by a model trained on the others.
    Out-of-fold predictions avoid label leakage, so labelled products can be used for evaluation.
    """
    products = (
        open_marketplace(spark, folder)
        .members(PRODUCT)
        .select(
            col(PRODUCT.natural_key).alias("product_id"),
            "category_name",
            pmod(xxhash64(PRODUCT.natural_key), num_folds).alias("fold"),
            # log(0) is null in Spark, so a zero weight is treated as missing.
            *[log(name).alias(name) for name in PRODUCT_MEASURES],
        )
    )
    labelled_folds_expr = collect_set(when(isnotnull("category_name"), col("fold")))
    labelled_folds, *means = products.agg(
        labelled_folds_expr, *map(avg, PRODUCT_MEASURES)
    ).first()
    imputed_df = products.fillna(
        {name: mean or 0.0 for name, mean in zip(PRODUCT_MEASURES, means)}
    )
    assembler = VectorAssembler(inputCols=list(PRODUCT_MEASURES), outputCol="features")
    features_df = assembler.transform(imputed_df)
    passthrough_cols = ("product_id", "category_name")
    prediction_col = "predicted_category"

    def predict_fold(fold: int) -> DataFrame:
        holdout_df = features_df.filter(col("fold") == fold)
        if not set(labelled_folds) - {fold}:
            return holdout_df.select(
                *passthrough_cols, lit(None).cast("string").alias(prediction_col)
            )
        train_df = features_df.filter(col("fold") != fold).dropna(
            subset="category_name"
        )
        indexer = StringIndexer(inputCol="category_name", outputCol="label")
        classifier = NaiveBayes(
            modelType="gaussian", probabilityCol="", rawPredictionCol=""
        )
        indexer_model, model = (
            Pipeline(stages=[indexer, classifier]).fit(train_df).stages
        )
        label_decoder = IndexToString(
            inputCol="prediction", outputCol=prediction_col, labels=indexer_model.labels
        )
        return label_decoder.transform(model.transform(holdout_df)).select(
            *passthrough_cols, prediction_col
        )

    return union_all(
        run_concurrently(
            spark, *[partial(predict_fold, fold) for fold in range(num_folds)]
        )
    )
