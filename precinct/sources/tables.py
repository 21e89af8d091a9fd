"""Readers for the incident tables stored as Parquet under one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from precinct import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference, stable columns)."""
    schema = schemas.TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incidents")


def read_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clustered_incidents")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incident_lines")


def read_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "area_centroids")


def read_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "area_assignments")
