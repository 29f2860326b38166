"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

``STAGES`` lists the steps. Each takes ``(spark, docs, data_dir)`` and works on
all documents that the step before it kept; all but the last return the columns
of the ``documents`` table. ``run`` applies them one after the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import byte_bpe, decontamination, line_dedup, line_quality, near_dedup
from dockflow.llm.queries import GOOD_SCORE, vocabulary
from dockflow.llm.sizes import small_or_shuffled
from dockflow.session import materialise
from dockflow.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, null and empty texts too if it does."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    field = line_quality.train(docs.select("doc_id", "text"), labels)
    return line_quality.score_documents(docs, field, score_col="_score").where(F.col("_score") >= GOOD_SCORE).drop("_score")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take passages out that an earlier document has; documents left without a word go."""
    shortened = line_dedup.remove_repeated_passages(docs)
    left = (F.size("removed_lines") == 0) | F.col("text").rlike("[^ \\t-\\r]")
    return shortened.where(left).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: that with the least id, null first.

    Rows that share an id are told apart by their texts; of rows equal in both, all
    stay or go. Null and blank texts are nobody's duplicates and stay.
    """
    spare = max(docs.columns, key=len) + "_"  # longer than every other name
    rows = docs.withColumn(spare, F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    groups = near_dedup.near_duplicates(rows, id_col=spare)
    copies = small_or_shuffled(groups.where("not kept").select(spare).distinct(), "copies")
    return rows.join(copies, spare, "left_anti").select(*docs.columns)


#: A benchmark item with fewer words is part of too many innocent documents.
LEAST_ITEM_WORDS = 5


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item of ``LEAST_ITEM_WORDS`` words or more.

    Of rows that share an id, all go if one does. Null and empty texts stay.
    """
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    n_words = F.size(F.regexp_extract_all("text", F.lit("[^ \\t-\\r]+"), 0))
    items = benchmark.where(n_words >= LEAST_ITEM_WORDS)
    return decontamination.remove_contaminated(docs, decontamination.contained_items(docs, items))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and its text as the ids decode to it.

    Every row is encoded by itself, repeated ones too; a null text counts as empty.
    """
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), ranks).drop("text")
    # Written first, so that no task needs a Python process for encoding and one for decoding at once.
    encoded = materialise(encoded, "token-ids")
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
        F.col("decoded").cast("string").alias("text"),
    )


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_passages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table; each result is written before the next reads it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
