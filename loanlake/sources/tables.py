"""Readers for the three raw tables kept as Parquet under one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlake.session import table_path

LOAN_EXTRACT = "loan_extract"
PAYMENT_UPDATES = "payment_updates"
CITY_DEMO = "city_demo"
CHARGE_OFF_LEDGER = "charge_off_ledger"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def loan_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw monthly loan extract: one row per loan, every column text."""
    return read_table(spark, data_dir, LOAN_EXTRACT)


def payment_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment-status report feed (text columns plus ``received_at``)."""
    return read_table(spark, data_dir, PAYMENT_UPDATES)


def city_demo(spark: SparkSession, data_dir: str) -> DataFrame:
    """City demographics records with their nested ``fields`` object."""
    return read_table(spark, data_dir, CITY_DEMO)


def charge_off_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings on charged-off loans: principal written off, recoveries and fees."""
    return read_table(spark, data_dir, CHARGE_OFF_LEDGER)


def flat_city_demo(spark: SparkSession, data_dir: str) -> DataFrame:
    """City demographics with the ``fields`` object turned into columns."""
    return city_demo(spark, data_dir).select("fields.*")
