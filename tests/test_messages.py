"""Alert message rendering: sentences, hashtags, flags, number formats, envelopes."""

import json

from pyspark.sql import functions as F

from sheetpulse.functions import text


def _render(spark, rows):
    df = spark.createDataFrame(rows, "total long, value long, country string")
    return df.select(
        text.alert_kind(F.col("value"), F.col("total")).alias("kind"),
        text.alert_sentence(F.col("value"), F.col("total"), F.lit(""), text.hashtag(F.col("country"))).alias("s"),
    ).collect()


def test_four_sentences_and_hashtag(spark):
    rows = [(1, 1, "Mordor"), (5, 5, "Mordor"), (5, 1, "Mordor"), (5, 2, "Mordor"), (1234, 2, "Mordor")]
    out = _render(spark, rows)
    assert "First case reported in" in out[0].s and "Raises total" not in out[0].s
    assert "First 5 cases reported in" in out[1].s and "Raises total" not in out[1].s
    assert "A new case reported today in" in out[2].s and "Raises total " in out[2].s
    assert "2 new cases reported today in" in out[3].s and "Raises total" in out[3].s
    assert "#mordor" in out[4].s
    assert [r.kind for r in out] == ["first_one", "first_many", "one_more", "many_more", "many_more"]
    # an empty flag leaves two spaces after "in"
    assert out[0].s == "First case reported in  #mordor."
    assert out[4].s == "2 new cases reported today in  #mordor. Raises total to 1,234."


def test_hashtag_cases(spark):
    given = ["Germany", "Hong Kong", " A 123 day at Hong Kong", "1 2 3", "Côte d'Ivoire", ""]
    want = ["#germany", "#hongkong", "#adayathongkong", "1 2 3", "#côtedivoire", ""]
    df = spark.createDataFrame([(g,) for g in given], "t string")
    got = [r.h for r in df.select(text.hashtag(F.col("t")).alias("h")).collect()]
    assert got == want


def test_flag_thousands_truncation(spark):
    df = spark.createDataFrame(
        [("DE", 1234, "2.9"), ("NA", -1234567, "-2.9"), (None, 999, "0")], "iso2 string, n long, x string"
    )
    out = df.select(
        text.flag_emoji(F.col("iso2")).alias("f"),
        text.thousands(F.col("n")).alias("t"),
        text.truncate_count(F.col("x").cast("decimal(38,6)")).alias("c"),
    ).collect()
    assert out[0].f == "\U0001F1E9\U0001F1EA" and out[1].f == "\U0001F1F3\U0001F1E6" and out[2].f == ""
    assert [r.t for r in out] == ["1,234", "-1,234,567", "999"]
    assert [r.c for r in out] == [2, -2, 0]


def test_envelope_and_payload(spark):
    df = spark.createDataFrame(
        [("s1", "H", "F"), ("s2", None, "F"), ("s3", "", None)], "s string, h string, f string"
    )
    out = df.select(text.status_envelope(F.col("s"), F.col("h"), F.col("f")).alias("st")).collect()
    assert [r.st for r in out] == ["H\n\ns1\n\nF", "s2\n\nF", "\n\ns3"]
    payload = df.select(text.webhook_payload(F.lit("Größe 🇩🇪\n\"q\"")).alias("p")).first().p
    assert json.loads(payload) == {"text": "Größe 🇩🇪\n\"q\""}
