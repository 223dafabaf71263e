"""Quality rules: word statistics, and lines that many documents of a host repeat.

Menus, notices and other boilerplate show as lines that a host has in many
documents.  Lines are normalised and hashed, the documents of each are counted
per host, lines above both limits are removed, and documents that lose most of
their words are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from keyloom.llm.components import checkpointed, join_by_hash
from keyloom.llm.words import BREAKS, find_words, portions

SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
#: A line is boilerplate if more documents than this have it, and more than this share of the host's.
MOST_DOCUMENTS, MOST_SHARE = 20, 0.005
#: A document is depleted if less than this share of its words is left.
LEAST_LEFT = 1 / 3
LEAST_WORDS = 50
#: Texts are measured together up to this many bytes.
BYTES_AT_ONCE = 1 << 18
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
WORD = r"[^\x20\x09-\x0D]+"


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between neighbouring offsets."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(total[offsets])


def _repeated(owner: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Which values occur twice or more with the same owner."""
    order = np.lexsort((value, owner))
    o, v = owner[order], value[order]
    same = np.zeros(len(v) + 1, bool)
    same[1:-1] = (v[1:] == v[:-1]) & (o[1:] == o[:-1])
    found = np.zeros(len(v), bool)
    found[order] = same[1:] | same[:-1]
    return found


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    seen: set[str] = set()
    found = 0
    for line in text.split("\n"):
        if line in seen:
            found += bool(line.strip(" \t\n\v\f\r"))
        else:
            seen.add(line)
    return found


def measure_texts(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    """The columns of MEASURES for portions of an array of texts."""
    for _, part in portions(texts, BYTES_AT_ONCE):
        words = find_words(part)
        data, offsets = words.data, words.offsets
        first, triple = words.runs(3)
        again = _repeated(words.text[first], triple)
        covered = np.zeros(len(words.text), bool)
        for i in range(3):
            covered[first[again] + i] = True
        yield [words.counts(), _per_text(~BREAKS[data] & ((data & 0xC0) != 0x80), offsets), _per_text(SYMBOLS[data], offsets),
               np.array([duplicate_lines(t or "") for t in part.to_pylist()], np.int64),
               np.bincount(words.text[covered], minlength=len(part))]


def measure_documents(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds the columns of MEASURES to every row, with the columns ``keep`` (by default all).

    Null texts count as empty.  Columns that have the name of a measure are replaced.
    """
    names = [m.split()[0] for m in MEASURES.split(", ")]
    rest = [c for c in (docs.columns if keep is None else keep) if c not in names]
    given = docs.select(*[F.col(f"`{c}`") for c in rest])
    schema = T.StructType([*given.schema.fields, *[T.StructField(n, T.LongType(), False) for n in names]])
    out = to_arrow_schema(schema)
    # A text that is kept goes to the Python workers once.
    if text in rest and isinstance(docs.schema[text].dataType, T.StringType):
        measured = rest.index(text)
    else:
        given, measured = docs.select(*[F.col(f"`{c}`") for c in rest], F.col(f"`{text}`").cast("string").alias("_measured")), len(rest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for found in measure_texts(batch.column(measured)):
                n = len(found[0])
                kept = [c.slice(at, n) for c in batch.columns[:len(rest)]]
                yield pa.RecordBatch.from_arrays([*kept, *[pa.array(x.astype(np.int64)) for x in found]], schema=out)
                at += n

    return given.mapInArrow(run, schema)


def boilerplate_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
                      most_documents: int = MOST_DOCUMENTS, most_share: float = MOST_SHARE) -> DataFrame:
    """The lines to remove: doc_id, text_hash, removed_lines (positions from 0) and removed_words.

    Lines are compared in lower case, with digits as 0 and single spaces, inside
    one host (null is a host too).  Copies of a document shall not turn its own
    text into boilerplate, so documents with the same whole text count once.
    Rows are named by their id and the hash of their text; repeated rows share
    an entry, rows without an id and those that keep all lines have none.
    """
    spaced = lambda l: F.trim(F.regexp_replace(F.translate(F.lower(l), "123456789", "0" * 9), r"[\x20\x09-\x0D]+", " "))
    words = lambda l: F.length(l) - F.length(F.replace(l, F.lit(" "), F.lit(""))) + 1
    marked = F.transform(F.transform(F.split(text, "\n"), spaced),
                         lambda l: F.named_struct(F.lit("n"), F.length(l), F.lit("h"), F.xxhash64(l), F.lit("words"), words(l)))
    lines = (docs.where(F.col(doc_id).isNotNull())
             .select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), marked.alias("marked"))
             .select("id", "text_hash", "host", F.posexplode("marked").alias("position", "mark")).where("mark.n > 0"))
    lines = checkpointed(lines.select("id", "text_hash", "host", "position", F.col("mark.h").alias("line"), "mark.words"))
    spread = (lines.select("host", "line", "text_hash").distinct()
              .groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > most_documents))
    # Both sides of the share count distinct texts; a page that a host has thousands of times doesn't hide its menus.
    hosts = lines.select("host", "text_hash").distinct().groupBy("host").agg(F.count("*").alias("size"))
    above = join_by_hash(spread, hosts, ["host"]).where(F.col("n") > most_share * F.col("size")).select("host", "line")
    removed = join_by_hash(lines, above, ["host", "line"]).groupBy("id", "text_hash").agg(
        F.collect_set(F.struct("position", "words")).alias("removed"))
    return removed.select(F.col("id").alias(doc_id), "text_hash", F.col("removed.position").alias("removed_lines"),
                          F.aggregate("removed", F.lit(0).cast("long"), lambda a, x: a + x["words"]).alias("removed_words"))


def judge_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
                    keep: list[str] | None = None) -> DataFrame:
    """Adds the measures, base_failed, removed_lines, removed_words and kept to every row.

    Columns of these names are replaced.  Null texts count as empty and fail.

    base_failed: fewer than LEAST_WORDS words, or over half of them in repeated
    three-word runs.  kept is false for those, and for documents of whose words
    less than LEAST_LEFT are left without the host's boilerplate lines.
    """
    rest = [c for c in (docs.columns if keep is None else keep) if c not in ("removed_lines", "removed_words")]
    measured = measure_documents(docs.withColumn("_text_hash", F.xxhash64(text)), text, [*rest, "_text_hash"])
    lines = boilerplate_lines(docs, doc_id, text, host).withColumnRenamed("text_hash", "_text_hash")
    found = join_by_hash(measured, lines, [doc_id, "_text_hash"], "left")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    lost = F.coalesce("removed_words", F.lit(0).cast("long"))
    return (found.withColumns({"base_failed": failed, "removed_words": lost,
                               "kept": ~failed & (F.col("n_words") - lost >= LEAST_LEFT * F.col("n_words"))}).drop("_text_hash"))


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the lines at the given positions; a null list removes none."""
    left = F.filter(F.transform(F.split(text, "\n"), lambda l, i: F.named_struct(F.lit("l"), l, F.lit("i"), i)), lambda x: ~F.array_contains(removed, x["i"]))
    return F.when(removed.isNull(), text).otherwise(F.array_join(left["l"], "\n"))
