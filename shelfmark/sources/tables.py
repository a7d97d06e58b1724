"""Catalogue tables as DataFrames.

Tables are Parquet files named ``<table>.parquet`` under one folder. Reading
goes through ``spark.read.parquet`` so that column pruning and predicate
pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

# Table names of the union catalogue.
SERVERS = "library_servers"
BIBLIO = "catalog_biblio"
AUTH = "catalog_auth"
PAGES = "harvest_pages"
ISNI = "isni_records"
ISNI_RESPONSES = "isni_responses"
TRIPLES = "wikidata_triples"
SPARQL_RESPONSES = "sparql_responses"
ISBN_RANGE_GROUPS = "isbn_range_groups"
CROSSWALK = "crosswalk_rules"

# Tables whose rows carry XML or JSON payloads that every job parses.
PAYLOAD_TABLES = frozenset({BIBLIO, AUTH, PAGES, ISNI_RESPONSES, SPARQL_RESPONSES})


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; zone-less times (stored as UTC) become ordinary timestamps.

    Payload tables are spread over the cluster's cores when the files give
    fewer splits than that (see ``spread_thin_scan``).
    """
    df = as_utc_timestamps(spark.read.parquet(table_path(data_dir, name)))
    return spread_thin_scan(df) if name in PAYLOAD_TABLES else df


def spread_thin_scan(df: DataFrame) -> DataFrame:
    """Round-robin a scan that has fewer splits than the cluster has cores.

    Parsing a payload costs far more than reading it, and a file written as
    one row group is read by one task. Large inputs already have many splits
    and pass through untouched, so the extra shuffle only ever moves small
    data. Column pruning and filters still reach the scan below it.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def as_utc_timestamps(df: DataFrame) -> DataFrame:
    """Cast every ``timestamp_ntz`` column to ``timestamp``; the jobs run with a UTC session zone."""
    ntz = {f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)}
    if not ntz:
        return df
    return df.select(*[F.col(c).cast("timestamp").alias(c) if c in ntz else F.col(c) for c in df.columns])


def write_table(df: DataFrame, path: str, mode: str = "error", partition_by: list[str] | None = None) -> None:
    """Write a new table as Parquet; existing data is never replaced. ``mode='append'`` adds rows in bulk."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
