"""The corpus operators applied to whole tables, with digests of their results.

Each function reads its table from ``data_dir`` and returns one row per record.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm import bpe, embeddings, languages, line_overlap, mixing, near_duplicates, personal_data, quality, repeated_bytes, url_filter, warc
from keyloom.session import new_run_dir

#: Rules of the URL report: verdict, host with its subdomains, start of the path.
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_digests(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encodes every document, decodes it again and returns digests of both.

    ``tokenizer`` is the path of a byte-level BPE file; by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    spec = bpe.read_tokenizer(spark, path)
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")

    @F.pandas_udf("string")
    def ids_sha256(ids):
        return ids.map(lambda x: hashlib.sha256(np.asarray(x, "<u4").tobytes()).hexdigest())

    decoded = bpe.decode_ids(bpe.encode_texts(docs, spec, decodes=None), spec)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          ids_sha256("ids").alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judges every page's URL by URL_RULES and, where none fits, by what is decided for its aliases."""
    pages = _table(spark, data_dir, "pages")
    judged = url_filter.judge_urls(pages.select("page_id", "url"), URL_RULES, url_filter.alias_links(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every page into web archives in the shared run folder and reports what reading them back gives."""
    folder = new_run_dir(spark, "archives")
    pages = _table(spark, data_dir, "pages").select("page_id", "url", F.encode("html", "UTF-8").alias("payload"))
    warc.write_archives(pages, folder)
    return warc.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicate documents that each document is in, and whether it stands for its group."""
    found = near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links at a cosine of 0.9 or more and the group of every embedding, and whether it stands for its group."""
    found = embeddings.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document and whether the quality rules keep it."""
    judged = quality.judge_documents(_table(spark, data_dir, "documents"), keep=["doc_id"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         F.size(F.coalesce("removed_lines", F.array().cast("array<int>"))).alias("n_removed_lines"), "removed_words")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and positions of the personal data in every document."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    certain = [k.name for k in personal_data.CERTAIN]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, certain),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(certain))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the blocks of lines that it shares with an earlier one."""
    found = line_overlap.remove_repeated_lines(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.coalesce(F.size("removed_lines"), F.lit(0)).alias("n_removed_lines"), "removed_lines", "text")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents repeated so that sources weigh as the square roots of their sizes, in random order."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that the corpus repeats."""
    found = repeated_bytes.remove_repeated_bytes(_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda a, r: a + r["end"] - r["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def document_languages(spark: SparkSession, data_dir: str, pieces: str | None = None) -> DataFrame:
    """The language of every document, learned from three quarters of those whose language is known.

    ``pieces`` is the path of a rank file; by default
    ``byte_bpe_multi_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = languages.read_pieces(spark, pieces or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = _table(spark, data_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = languages.learn_languages(docs.where("not held_out"), vocabulary)
    return languages.identify_languages(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")
