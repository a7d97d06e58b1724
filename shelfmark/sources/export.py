"""Report sinks: CSV reports and per-server merge worklists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def report_export(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header row and the frame's column order, in a new folder.

    Spark writes one part file per partition, in parallel; NULL stays an empty
    field rather than the text 'None'.
    """
    spark = df.sparkSession
    # Report headers may differ only by case (Author and author), which the
    # file writer accepts only under case-sensitive resolution.
    previous = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        (df.write.option("header", True).option("escape", '"').option("encoding", "UTF-8")
         .csv(path))
    finally:
        spark.conf.set("spark.sql.caseSensitive", previous)


WORKLIST_HEADER = "Merge Links:"


def worklist_export(links: DataFrame, path: str) -> None:
    """One text file per server: a header line, then distinct sorted tab-separated links.

    Lines are hashed to tasks by server, so each server's file is written by
    one task; servers with no links get no file.
    """
    lines = links.select(
        "server_id",
        F.concat_ws("\t", F.col("url"), F.col("cluster_id").cast("string"), F.col("kept_name"), F.col("other_name"))
        .alias("line"),
    ).distinct()
    headers = lines.select("server_id").distinct().select("server_id", F.lit(WORKLIST_HEADER).alias("line"))
    ordered = (lines.withColumn("_o", F.lit(1)).unionByName(headers.withColumn("_o", F.lit(0)))
               .repartition("server_id").sortWithinPartitions("server_id", "_o", "line"))
    ordered.select("server_id", "line").write.partitionBy("server_id").text(path)
