"""Landed tables: one Parquet table per entity in a folder, as the landing job stores them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from postlens.schemas import LANDED_TABLES, STREAM_RECORDS_TABLE


def landed_path(root: str, table: str) -> str:
    return os.path.join(root, f"{table}.parquet")


def read_landed(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Raw landed rows of ``entity`` (``pin``, ``geo`` or ``user``) under ``root``."""
    return spark.read.parquet(landed_path(root, LANDED_TABLES[entity]))


def read_stream_records(spark: SparkSession, root: str) -> DataFrame:
    """Stream records landed under ``root`` as a static table."""
    return spark.read.parquet(landed_path(root, STREAM_RECORDS_TABLE))


def stream_records_glob(root: str) -> str:
    """Glob matching the stream record table under ``root`` and no other, usable as a file stream source."""
    return os.path.join(root, f"{STREAM_RECORDS_TABLE}[.]parquet")


class Landed:
    """The landed raw tables and their cleaned forms under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, entity: str) -> DataFrame:
        return read_landed(self.spark, self.root, entity)

    @property
    def posts(self) -> DataFrame:
        return self.raw("pin")

    @property
    def geo(self) -> DataFrame:
        return self.raw("geo")

    @property
    def users(self) -> DataFrame:
        return self.raw("user")

    @property
    def records(self) -> DataFrame:
        return read_stream_records(self.spark, self.root)

    def clean_posts(self) -> DataFrame:
        from postlens.operators.cleaning import clean_posts

        return clean_posts(self.posts)

    def clean_geo(self) -> DataFrame:
        from postlens.operators.cleaning import clean_geo

        return clean_geo(self.geo)

    def clean_users(self) -> DataFrame:
        from postlens.operators.cleaning import clean_users

        return clean_users(self.users)
