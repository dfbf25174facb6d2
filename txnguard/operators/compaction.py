"""Few files for each day, holding the very rows of the many small ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard import schema as S

DAY = "landed_day"


def write_by_day(df: DataFrame, path: str, time: str, rows_per_file: int) -> None:
    """Write ``df`` in folders by UTC day of ``time``, with at most ``rows_per_file`` rows in a file.

    A day has at most twice as many files as its rows need. Busy days are dealt to several
    tasks by a random number, so exact copies are spread too. ``df`` must come from files:
    the numbers follow from its rows' places there, so a retried task deals them alike.
    """
    spark = df.sparkSession
    rows = df.withColumns({DAY: F.to_date(time), "_place": F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))})
    # Whole files only: with n rows in b parts there are at most n / rows_per_file + b files.
    parts = rows.groupBy(DAY).agg(F.greatest(F.lit(1), F.floor(F.count("*") / rows_per_file)).alias("_parts"))
    dealt = rows.join(F.broadcast(parts), DAY).withColumn("_part", F.pmod("_place", "_parts"))
    # A set number of tasks keeps the rows of a part together.
    dealt = dealt.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), DAY, "_part").drop("_place", "_parts", "_part")
    dealt.write.option("maxRecordsPerFile", rows_per_file).partitionBy(DAY).parquet(path)


def check_same_rows(old: DataFrame, new: DataFrame) -> None:
    """Raise unless both tables hold the same rows, each as often.

    Compares the number of rows and the sums of two independent 64-bit hashes of each.
    """
    columns = sorted(old.columns)

    def totals(df: DataFrame):
        hashes = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)")) for seed in (1, 2)]
        return df.agg(F.count("*"), *hashes).first()

    if sorted(new.columns) != columns or totals(old) != totals(new):
        raise ValueError("the new table does not hold the rows of the old one")


def days_and_files(table: DataFrame) -> DataFrame:
    """Rows, rows without an event id, total amount and files of each landing day."""
    rows = table.select(DAY, "event_id", "amount", F.col("_metadata.file_path").alias("file"))
    by_file = rows.groupBy(DAY, "file").agg(
        F.count("*").alias("n"), F.count_if(F.col("event_id").isNull()).alias("null_ids"), F.sum("amount").alias("amount_total")
    )
    return by_file.groupBy(F.col(DAY).cast("date").alias(DAY)).agg(
        F.sum("n").alias("n"),
        F.sum("null_ids").alias("null_ids"),
        F.sum("amount_total").cast(S.TOTAL_TYPE).alias("amount_total"),
        F.count("*").alias("files"),
    )
