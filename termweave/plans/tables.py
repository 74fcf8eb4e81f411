"""Locating and reading the input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from termweave import schemas
from termweave.sources import stored
from termweave.sources.logs import read_record_log
from termweave.sources.stopwords import read_stop_words


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def doc_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_record_log(spark, table_path(data_dir, "doc_records"))


def index_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_record_log(spark, table_path(data_dir, "index_records"))


def total_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_record_log(spark, table_path(data_dir, "total_records"))


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stop_words(spark, table_path(data_dir, "stop_words"))


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.UPLOADS).parquet(table_path(data_dir, "uploads"))


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.SEARCH_REQUESTS).parquet(table_path(data_dir, "search_requests"))


def topn_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.TOPN_REQUESTS).parquet(table_path(data_dir, "topn_requests"))


def index_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.INDEX_COMMITS).parquet(table_path(data_dir, "index_commits"))


def report(spark: SparkSession, rows: DataFrame, location: str | None, name: str) -> None:
    """Store what a job could not take or answer as table ``name`` at its location.

    Without a location of its own, the job's report goes to a new folder below the
    session's shared checkpoint folder.
    """
    stored.commit(spark, rows, f"{location or stored.new_location(spark, 'reports')}/{name}")
