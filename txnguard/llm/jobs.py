"""Jobs over the text tables of a folder: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.llm.alignment import align_tokens, rate_links
from txnguard.llm.copies import exact_copies
from txnguard.llm.decontaminate import find_passages
from txnguard.llm.language_model import score_texts
from txnguard.llm.mixing import mix_sources
from txnguard.llm.near_copies import near_copies
from txnguard.llm.phrases import mine_phrases
from txnguard.llm.repeats import remove_repeats
from txnguard.llm.sharding import shard_by_size
from txnguard.llm.stored import stored
from txnguard.llm.surrogates import replace_personal_data
from txnguard.llm.token_files import read_token_files, write_token_files
from txnguard.llm.toxicity import fit_severity, score_severity
from txnguard.session import new_job_dir, shared_dir


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    shared_dir(spark)  # operators checkpoint there
    return spark.read.parquet(f"{folder}/{table}.parquet")


def group_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_copies(_read(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen training shards of near equal bytes."""
    return shard_by_size(_read(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of each document when sources are mixed to their weights."""
    return mix_sources(_read(spark, folder, "documents"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat a passage of a benchmark item, and which items."""
    found = find_passages(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    hit = F.aggregate("passage_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        F.col("passage_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size("passage_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passage_items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


#: Expected grade from which a document counts as toxic.
TOXIC_FROM = 0.5


def grade_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity grade of every document (0 clean, 1 toxic, 2 very toxic)."""
    docs = _read(spark, folder, "documents")
    model = fit_severity(docs, _read(spark, folder, "labels"), "toxic")
    return score_severity(docs, model).withColumn("toxic", F.col("severity") >= TOXIC_FROM)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left of each document once passages of 50 words or more held by earlier documents are cut."""
    return remove_repeats(_read(spark, folder, "documents")).drop("kept_text")


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicate texts of every document."""
    return near_copies(_read(spark, folder, "documents"))


def replace_private_details(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """Documents with personal data replaced by surrogates, which only holders of the secret ``key`` can redo."""
    return replace_personal_data(_read(spark, folder, "documents"), key)


def score_with_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document; one document in seven, by a checksum of its id, is held out of training."""
    docs = _read(spark, folder, "documents")
    return score_texts(docs, F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2)


def write_token_ids(spark: SparkSession, folder: str, vocabulary: str = "word_bpe_49k.json", end_id: int = 2) -> DataFrame:
    """Tokenize all documents into files, then say where each stands in them, with a checksum of its ids as read back."""
    files = new_job_dir(spark, "token-files")
    write_token_files(_read(spark, folder, "documents"), files, vocabulary, end_id)
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def align_tokenizers(
    spark: SparkSession, folder: str, byte_file: str = "byte_bpe_50k.json", piece_file: str = "piece_bpe_32k.model"
) -> DataFrame:
    """How two tokenizers cut each document, and how usual its links between their tokens are."""
    aligned = align_tokens(_read(spark, folder, "documents"), byte_file, piece_file)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    links = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens")
    return rate_links(links, byte_file, piece_file).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )


def find_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep company most."""
    return mine_phrases(_read(spark, folder, "documents"))
