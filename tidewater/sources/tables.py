"""Reading the stored tables of a warehouse folder.

A warehouse folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a directory of parts).  Tables are read lazily with Spark's
Parquet reader, so filters and column selections of later steps reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Tables of the star schema and the raw landed feeds, by name.
DIMENSIONS = (
    "fishing_areas", "species", "species_synonyms", "species_groups",
    "group_overrides", "status_codes", "locations",
)
BRIDGES = ("area_stocks",)
FACTS = ("capture_facts", "assessments")
FEEDS = ("catch_records", "landed_lines")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


class Warehouse:
    """Named tables of one folder, read on first use.

    ``overrides`` replaces a table by a DataFrame, for instance a bridge that
    a previous step rebuilt, without touching the stored copy.
    """

    def __init__(self, spark: SparkSession, root: str, **overrides: DataFrame):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = dict(overrides)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(table_path(self.root, name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def with_tables(self, **tables: DataFrame) -> "Warehouse":
        """A copy of this warehouse in which some tables are replaced."""
        other = Warehouse(self.spark, self.root)
        other._cache = {**self._cache, **tables}
        return other
