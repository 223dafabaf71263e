"""From raw documents to a token mixture for training, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; its result is
written as Parquet and read again as the next stage's documents.  All but the
last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm import bpe, line_overlap, mixing, near_duplicates, quality
from keyloom.session import new_run_dir

#: Sources weigh as this power of their size, so that small ones are seen more often.
SOURCE_POWER = 0.7


def _own_name(column: str) -> str:
    return column if column in ("doc_id", "text", "source") else f"own column {column}"


def _apart(docs: DataFrame) -> DataFrame:
    """The documents with columns that no operator reads renamed, so that none is replaced by a measure of the same name."""
    return docs.select(*[F.col(f"`{c}`").alias(_own_name(c)) for c in docs.columns])


def _as_documents(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their names again, with n_chars set to the length of the text as it is now."""
    length = lambda c: F.length("text").cast(docs.schema[c].dataType)
    return found.select(*[(length(c) if c == "n_chars" else F.col(f"`{_own_name(c)}`")).alias(c) for c in docs.columns])


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject, and boilerplate lines from the others."""
    judged = quality.judge_documents(_apart(docs)).where("kept")
    return _as_documents(judged.withColumn("text", quality.without_lines(F.col("text"), F.col("removed_lines"))), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops blocks of lines that an earlier document has, and documents of which no word is left."""
    found = line_overlap.remove_repeated_lines(_apart(docs))
    return _as_documents(found.where(F.col("removed_lines").isNull() | F.col("text").rlike(quality.WORD)), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates; rows without an id stay."""
    groups = near_duplicates.near_duplicates(docs)
    kept = groups.where("doc_id = component_id").select("doc_id", F.xxhash64("doc_id").alias("_hash"))
    keyed = _apart(docs).withColumn("_hash", F.xxhash64("doc_id"))
    found = keyed.join(kept, ["doc_id", "_hash"], "left_semi").dropDuplicates(["doc_id", "_hash"])
    return _as_documents(found.unionByName(keyed.where("doc_id is null")), docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats documents until their sources have the target weights, in random order."""
    return _as_documents(mixing.mix_sources(_apart(docs), power=SOURCE_POWER), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, lang, source, n_tokens, ids, and whether the ids decode to the same text, for every row; null texts have no ids."""
    spec = bpe.read_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return bpe.encode_texts(docs, spec).select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", "decodes")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_to_weights),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the last one's result."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
