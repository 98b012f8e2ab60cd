"""Declared schemas and readers for the input tables.

Every table is read with an explicit schema, so a scan never infers types and
Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEPOT_TOWNS = T.StructType(
    [
        T.StructField("depot_id", T.LongType()),
        T.StructField("town", T.StringType()),
        T.StructField("state", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
    ]
)

DELIVERIES = T.StructType(
    [
        T.StructField("week", T.IntegerType()),
        T.StructField("depot_id", T.LongType()),
        T.StructField("channel_id", T.IntegerType()),
        T.StructField("route_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("units_sold", T.IntegerType()),
        T.StructField("pesos_sold", T.DoubleType()),
        T.StructField("units_returned", T.IntegerType()),
        T.StructField("pesos_returned", T.DoubleType()),
        T.StructField("demand", T.IntegerType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)

FORECAST_REQUESTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("depot_id", T.LongType()),
        T.StructField("channel_id", T.IntegerType()),
        T.StructField("route_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
    ]
)

TREE = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("left_children", T.ArrayType(T.IntegerType())),
        T.StructField("right_children", T.ArrayType(T.IntegerType())),
        T.StructField("split_indices", T.ArrayType(T.IntegerType())),
        T.StructField("split_conditions", T.ArrayType(T.FloatType())),
        T.StructField("default_left", T.ArrayType(T.IntegerType())),
        T.StructField("split_type", T.ArrayType(T.IntegerType())),
        T.StructField("loss_changes", T.ArrayType(T.FloatType())),
        T.StructField("sum_hessian", T.ArrayType(T.FloatType())),
    ]
)

SAVED_MODELS = T.StructType(
    [
        T.StructField("segment", T.StringType()),
        T.StructField("saved_at", T.TimestampNTZType()),
        T.StructField("format_version", T.StringType()),
        T.StructField("feature_names", T.ArrayType(T.StringType())),
        T.StructField("missing_value", T.DoubleType()),
        T.StructField(
            "learner",
            T.StructType(
                [
                    T.StructField(
                        "learner_model_param",
                        T.StructType(
                            [
                                T.StructField("base_score", T.StringType()),
                                T.StructField("num_feature", T.StringType()),
                            ]
                        ),
                    ),
                    T.StructField(
                        "gradient_booster",
                        T.StructType(
                            [
                                T.StructField(
                                    "model",
                                    T.StructType([T.StructField("trees", T.ArrayType(TREE))]),
                                )
                            ]
                        ),
                    ),
                ]
            ),
        ),
    ]
)

SCHEMAS = {
    "depot_towns": DEPOT_TOWNS,
    "products": PRODUCTS,
    "deliveries": DELIVERIES,
    "forecast_requests": FORECAST_REQUESTS,
    "horizon_deliveries": DELIVERIES,
    "saved_models": SAVED_MODELS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "deliveries")


def depot_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "depot_towns")


def forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_requests")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_models")
