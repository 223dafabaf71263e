"""Tokenizers, fact rules, validation, command parsing and typed records."""

from pyspark.sql import functions as F

from keyloom.functions.text import ASCII_SPLIT, LITERAL_SPLIT, WORD_SPLIT, tokens
from keyloom.sources import typed


def counts(spark, text, pattern, keep_empty=False):
    df = spark.createDataFrame([(text,)], "value string")
    toks = df.select(F.explode(tokens("value", pattern, keep_empty)).alias("t"))
    return {r.t: r["count"] for r in toks.groupBy("t").count().collect()}


def test_tokenizers(spark):
    text = "Hej, på dig! hej"
    assert counts(spark, text, LITERAL_SPLIT, keep_empty=True) == {"hej, på dig! hej": 1}
    assert counts(spark, text, ASCII_SPLIT) == {"hej": 2, "p": 1, "dig": 1}
    assert counts(spark, text, WORD_SPLIT) == {"hej": 2, "på": 1, "dig": 1}


def test_case_mapping_is_full_unicode(spark):
    row = spark.createDataFrame([("Straße ﬁx İ",)], "v string").select(
        F.upper("v").alias("u"), F.lower("v").alias("l")).first()
    assert row.u == "STRASSE FIX İ" and row.l == "straße ﬁx i̇"


FACT_COLS = ("fact_seq bigint, fact_type string, game_id string, player_id string, "
             "position struct<x:bigint,y:bigint>, direction string, timestamp timestamp")


def fact_rows(spark, rows):
    return spark.createDataFrame(rows, FACT_COLS)


# A game id made up for the test.
GID = "284de61f-91a2-4769-a412-fc545154e42c"


def test_typed_record_defaults(spark, tmp_path):
    only_latest = spark.createDataFrame([("2026-05-04",)], "latest string")
    schema = '{"type":"record","name":"Partial","fields":[{"name":"latest","type":"string"}]}'
    typed.write_records(only_latest, str(tmp_path / "partial"), schema)
    row = typed.read_records(spark, str(tmp_path / "partial"), typed.GAME_SCHEMA).first()
    assert row["count"] == 0 and row["latest"] == "2026-05-04"
