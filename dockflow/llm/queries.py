"""Corpus jobs over a folder of tables: ``documents``, ``labels``, ``benchmark`` and ``pages``.

Each job takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet`` and
returns one row per document or page. Vocabulary files are found through the
environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import (
    byte_bpe, decontamination, lexical_search, line_dedup, line_quality, near_dedup, sharding, text_outliers,
    token_files, url_rules, web_archives,
)
from dockflow.session import work_path
from dockflow.sources.tables import table_path

#: Listed URL rules: host, start of the path, verdict.
URL_RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
]
#: A document with at least this score counts as good.
GOOD_SCORE = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document and digests of its ids and of the decoded bytes."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode_texts(docs, ranks).drop("text")
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document by its two-word shingles."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"), words=2)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in 24 shards, and its shard once there is one more.

    The document's id and the number of shards decide (law ``key``).
    """
    tree = sharding.even_tree(regions=2, racks=3, shards=4)
    placed = sharding.assign_shards(_table(spark, data_dir, "documents"), tree, sharding.with_new_region(tree))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def text_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the rules keep it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return text_outliers.judge_texts(docs).select(
        "doc_id", *text_outliers.STATISTICS, "base_failed", "kept", "distance"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the shingles found of each item's."""
    return decontamination.contained_items(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of 50 words or more that an earlier one has."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_passages(docs).select(
        "doc_id", F.size("removed_lines").alias("n_removed"), "removed_lines", "text"
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and checksum of every document in compressed token files, read back from them."""
    folder = work_path(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"), folder)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32")
    )


def held_out(id_col: str = "doc_id") -> Column:
    """Every fifth document by a checksum of its id; its labels are never learned."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from labels that are not held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    field = line_quality.train(docs, _table(spark, data_dir, "labels").where(~held_out()))
    return line_quality.score_documents(docs, field).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL by listed rules and rules mined from quality labels."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    labels = (
        _table(spark, data_dir, "labels").where("doc_id is not null and quality is not null")
        .groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
    )
    mined = url_rules.mine_rules(pages.join(labels, F.col("page_id") == F.col("doc_id")).select("url", "bad"))
    return url_rules.judge_urls(pages, mined, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages, written to web archives and read back: size, digest and what a copy refers to."""
    folder = work_path(spark, "web-archives")
    web_archives.write_archives(_table(spark, data_dir, "pages"), folder)
    number = lambda c: F.regexp_extract(c, ":([^:]*)$", 1).try_cast("long")
    return web_archives.read_archives(spark, folder, payloads=False).where("gap is null").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    folder = work_path(spark, "search-index")
    lexical_search.build_index(_table(spark, data_dir, "documents"), folder)
    return lexical_search.search(spark, folder, _table(spark, data_dir, "benchmark"))
