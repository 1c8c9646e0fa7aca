"""The corpus operators applied to whole tables: functions of (spark, folder of <table>.parquet)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.centroids import cluster_vectors
from ordermart.llm.decontamination import find_leaks
from ordermart.llm.html_text import extract_text
from ordermart.llm.language_id import identify_languages
from ordermart.llm.language_model import score_texts
from ordermart.llm.line_repeats import without_repeated_lines
from ordermart.llm.near_duplicates import near_duplicates
from ordermart.llm.neighbours import nearest_vectors
from ordermart.llm.passages import without_repeated_passages
from ordermart.llm.pieces import decode_ids, encode_texts
from ordermart.llm.storage import written
from ordermart.llm.url_rules import judge_urls

PIECE_MODEL = "piece_bpe_32k.model"
#: Which sites and sections a crawl takes: host, beginning of the path, verdict.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id: the same on every run and cluster."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def piece_model(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / PIECE_MODEL)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that stands in a document: doc_id, item_id, edits."""
    return find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page: page_id, url, text."""
    return extract_text(table(spark, tables_dir, "pages")).select("page_id", "url", "text")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one: query_id, rank, vec_id, score."""
    return nearest_vectors(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without passages of 400 bytes that stand elsewhere too, as a digest."""
    return without_repeated_passages(table(spark, tables_dir, "documents")).drop("kept")


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's SentencePiece ids, and whether decoding them gives its text back: doc_id, n_ids, ids, restored."""
    model = piece_model(tokenizer_dir)
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = decode_ids(encode_texts(documents, model), model, text="decoded")
    return decoded.select("doc_id", F.size("ids").alias("n_ids"), "ids", F.col("decoded").eqNullSafe(F.col("text")).alias("restored"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document: doc_id, n_shingles, component_id."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without lines that stand elsewhere too: doc_id, text, lines_removed."""
    return without_repeated_lines(table(spark, tables_dir, "documents")).select("doc_id", "text", "lines_removed")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a model learnt from six of seven; see ``score_texts``."""
    return score_texts(table(spark, tables_dir, "documents"), fold(7) != 2)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from four of five: doc_id, held_out, lang_pred, score."""
    found = identify_languages(table(spark, tables_dir, "documents").select("doc_id", "text", "lang"), fold(5) != 0)
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def url_verdicts(spark: SparkSession, tables_dir: str, rules: list[tuple[str, str, str]] = URL_RULES) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule: page_id, host, path, rule, verdict."""
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    return judge_urls(table(spark, tables_dir, "pages"), listed).select("page_id", "host", "path", "rule", "verdict")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector, with its squared distance, those summed, and a digest of its centroid."""
    members, centroids = cluster_vectors(table(spark, tables_dir, "embeddings"))
    members = written(members, "clusters")
    # One row for each centroid: both the window and the broadcast are as small as their number.
    sums = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0)))).join(centroids, "cluster")
    return members.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
