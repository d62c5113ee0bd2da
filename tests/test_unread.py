"""Texts that are no numbers, against a plain model that reads every cell of every poll."""

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sheetpulse.functions.parsing import parse_label_date
from sheetpulse.operators.grid import DAILY_WIDTH, SUMMARY_COLUMNS
from sheetpulse.plans import catalog

NUMBER = r"([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def is_number(text, tab):
    plain = text.replace(",", "").replace("+", "" if tab == "daily" else "+").strip(" \t\n\r\f\v")
    whole = rf"-?{NUMBER}([eE][-+]?[0-9]+)?" if tab == "daily" else rf"[-+]?{NUMBER}"
    return bool(re.fullmatch(whole, plain)) and abs(Decimal(plain)) < Decimal(10) ** 32


def expected(spark, polls):
    grids = polls.filter("values is not null").collect()
    labels = {cell for r in grids if r.tab == "daily" and len(r["values"]) > 3 for cell in r["values"][3]}
    dates = spark.createDataFrame([(x,) for x in labels], "label string").select("label", parse_label_date(F.col("label")))
    dates = {r[0]: r[1] for r in dates.collect()}
    shown = defaultdict(set)
    for r in grids:
        if r.tab == "daily":
            header = r["values"][3][1 : 1 + DAILY_WIDTH] if len(r["values"]) > 3 else []
            for row in r["values"][4:]:
                cells = row[1 : 1 + DAILY_WIDTH]
                for label, cell in zip(header[1:], cells[1:]):
                    if cells[0] and dates[label] and cell.strip() and not is_number(cell, "daily"):
                        shown[r.feed_id, "daily", cells[0], str(dates[label]), cell].add(r.poll_ts)
        else:
            for row in r["values"][3:]:
                named = {name: row[at] for name, at in SUMMARY_COLUMNS.items() if at < len(row)}
                name = named.pop("territory", "")
                for field, cell in named.items():
                    if name.strip() and name != "0" and cell.strip() and not is_number(cell, "summary"):
                        shown[r.feed_id, "summary", name, field, cell].add(r.poll_ts)
    return {(*key, len(polls), min(polls), max(polls)) for key, polls in shown.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_unread_counts_equal_a_model(spark, folder, request):
    tables = request.getfixturevalue(folder)
    got = [tuple(r) for r in catalog.unread_counts(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(spark, catalog._polls(spark, tables)) and got
