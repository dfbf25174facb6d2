"""From raw documents to training shards, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; ``run`` writes every
result as Parquet and reads it back as the next stage's documents. ``sf_dir`` is the folder
that holds ``documents.parquet`` and, for the first and third stage, ``labels.parquet`` and
``benchmark.parquet``.

Rows are told apart by id and text, so null and repeated ids do no harm. Stages pack a row's
own columns into one, so their names can't clash with the operators' own. Empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.llm.decontaminate import find_passages
from txnguard.llm.jobs import TOXIC_FROM
from txnguard.llm.mixing import mix_sources
from txnguard.llm.near_copies import drop_near_copies
from txnguard.llm.sharding import shard_by_size
from txnguard.llm.toxicity import fit_severity, score_severity
from txnguard.session import new_job_dir


def _packed(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.struct(*docs.columns).alias("doc"), "text", "source",
        F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("row"),
    )


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose expected severity reaches ``TOXIC_FROM``; null texts stay."""
    model = fit_severity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), "toxic")
    return score_severity(_packed(docs), model, ["doc"]).where(F.col("severity") < TOXIC_FROM).select("doc.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicate texts stays; all blank texts are one group."""
    return drop_near_copies(docs)


def reject_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item, or a whole shorter item."""
    found = find_passages(_packed(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), ["doc"])
    return found.where(F.size("passage_spans") == 0).select("doc.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights.

    A document stands as often as the mix takes it, to the nearest whole number.
    """
    rows = _packed(docs)
    taken = mix_sources(rows, id_col="row").groupBy("row").agg(F.try_divide(F.sum("taken"), F.sum("size")).alias("times"))
    times = taken.select("row", F.round("times").cast("int").alias("times")).where("times > 0")
    return rows.join(times, "row").select("doc", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("doc.*")


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with ``training_shard`` (0 to 15), of near equal bytes; repeats share a shard.

    A column of that name that the documents have already is replaced.
    """
    rows = _packed(docs.drop("training_shard"))
    shards = shard_by_size(rows, id_col="row").groupBy("row").agg(F.min("shard").alias("training_shard"))
    return rows.join(shards, "row").select("doc.*", "training_shard")


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", reject_benchmark_text),
    ("mixing", mix_to_weights),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; results stay under the shared checkpoint folder."""
    folder = new_job_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
