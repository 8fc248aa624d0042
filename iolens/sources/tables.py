"""Readers for the telemetry tables of a data folder (one Parquet table per name).

Readers only declare scans; Catalyst prunes the columns and pushes filters
into each Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW = "telemetry_raw"
LEGACY = "telemetry_legacy"
RUNS = "test_runs"
FAULTS = "fault_injections"
MODELS = "device_models"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed telemetry lines: every telemetry field as text plus landing identity."""
    return read_table(spark, data_dir, RAW)


def read_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed feed of older collectors (no cpu, memory or io wait)."""
    return read_table(spark, data_dir, LEGACY)


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RUNS)


def read_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FAULTS)


def read_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODELS)
