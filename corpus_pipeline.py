"""From raw documents to token ids: a table of documents goes through five stages, each written before the next.

Documents in no known language are dropped, repeated lines cut, near-duplicates reduced to one document,
documents that hold benchmark items dropped, and what is left is encoded.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.decontamination import without_leaks
from ordermart.llm.language_id import UNDETERMINED, identify_languages
from ordermart.llm.line_repeats import without_repeated_lines
from ordermart.llm.near_duplicates import near_duplicates
from ordermart.llm.pieces import encode_texts
from ordermart.llm.queries import piece_model, table
from ordermart.session import shared_dir

#: A document stays if its language is at least as probable as all others together.
SURE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told; those without a letter go. Learns from all labelled documents."""
    found = identify_languages(docs, F.col("lang").isNotNull())
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= SURE)).select(docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that stand elsewhere; those that held nothing else go. n_chars follows the text."""
    kept = without_repeated_lines(docs).where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id.

    Repeated rows count once. Rows without a doc_id cannot be told apart and stay.
    """
    firsts = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return (docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
            .union(docs.where("doc_id is null")).select(docs.columns))


def off_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which no benchmark item stands."""
    return without_leaks(docs, table(spark, tables_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document: doc_id, lang, source, ids."""
    return encode_texts(docs, piece_model()).select("doc_id", "lang", "source", "ids")


STAGES = [
    ("language identification", known_language),
    ("line deduplication", own_lines),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", off_benchmark),
    ("tokenization", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the documents of ``tables_dir`` through all stages; each result is a new table in the shared folder."""
    docs = table(spark, tables_dir, "documents")
    folder = f"{shared_dir(spark)}/corpus/pipeline-{uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
