"""A catalog table of bars stored by year, of which single years are replaced.

Each year is a partition of its own. A new version of a year is written to a new
folder, to which the partition is pointed once it is complete. Other years'
files aren't touched, readers never see half a year, and no file is deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.sources.catalog import make_way

BARS_TABLE = "market.bars"
COLUMNS = (
    "symbol STRING, bar_time TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, "
    "source_file STRING, file_time TIMESTAMP, line_no BIGINT, year INT"
)


def create_table(spark: SparkSession, name: str, path: str) -> None:
    """An empty table at a new folder; an earlier one that this library made is let go, another is refused."""
    mark = make_way(spark, name)
    spark.sql(f"CREATE TABLE {name} ({COLUMNS}) USING parquet PARTITIONED BY (year) LOCATION '{path}' TBLPROPERTIES ({mark})")


def read_years(spark: SparkSession, name: str, years: Sequence[int]) -> DataFrame | None:
    """The table's rows of these years, read from their partitions only; None if there is no such table."""
    return spark.table(name).where(F.col("year").isin(list(years))) if spark.catalog.tableExists(name) else None


def replace_years(rows: DataFrame, years: Sequence[int], name: str, path: str) -> None:
    """Make ``rows``, written under the new folder ``path``, the table's content for ``years``."""
    spark = rows.sparkSession
    if not spark.catalog.tableExists(name):
        create_table(spark, name, f"{path}/table")
    columns = [c for c in spark.table(name).columns if c != "year"]
    dealt = rows.select(*columns, "year").repartition("year", F.to_date(F.trunc("bar_time", "month")))
    dealt.write.mode("errorifexists").partitionBy("year").parquet(f"{path}/years")
    for year in years:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (year = {year})")
        spark.sql(f"ALTER TABLE {name} PARTITION (year = {year}) SET LOCATION '{path}/years/year={year}'")
