"""Document catalogue questions."""

import datetime as dt

import pytest
from touchline.plans import documents

NAMES = ["document_rejects", "latest_documents", "late_arrivals", "pending_work",
         "pending_runs"]


LANDED = "kind string, url string, run_date date, fetch_seq long, body string"


def test_reject_reasons(spark):
    d = dt.date(2024, 1, 1)
    # Made-up documents covering every reason and the readable forms.
    rows = [
        ("profile", "u1", d, 1, None),
        ("stats", "u2", d, 2, " \n "),
        ("market", "u3", d, 3, "<html><body><h1>429 Too Many Requests</h1></body></html>"),
        ("market", "u4", d, 4, '{"list": 5}'),
        ("market", "u5", d, 5, '﻿{"list": [], "highest": "-"}'),
        ("profile", "u6", d, 6, "<html><body><h1>Error</h1></BODY></HTML>"),
        ("profile", "u7", d, 7, '<html><h1 class="x data-header__headline-wrapper">A</h1>'),
        ("profile", "u8", d, 8, '<html><h1 class="data-header__headline-wrapper">A</h1></html>'),
        ("live", "u9", d, 9, "<html><body><p>nothing</p></body></html>"),
        ("live", "u9", d, 9, "<html><body><p>nothing</p></body></html>"),
        ("club", "u10", d, 10, "<html><body></body></html>"),
    ]
    got = {r.fetch_seq: r.reason for r in
           documents.find_rejects(spark.createDataFrame(rows, LANDED)).collect()}
    assert got == {1: "no_body", 2: "no_body", 3: "unparsable", 4: "unparsable",
                   6: "no_content", 7: "unparsable", 9: "no_content"}


def test_late_arrivals_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(documents, "SEQ_BLOCK", 2)
    d = dt.date(2024, 1, 10)
    rows = [("profile", "a", d, 1, "x"), ("profile", "b", d - dt.timedelta(days=3), 4, "x"),
            ("profile", "c", d + dt.timedelta(days=1), 5, "x"),
            ("profile", "d", d, 9, "x"), ("profile", "d", d, 9, "x")]
    got = {r.fetch_seq: r.lag_days for r in
           documents.find_late(spark.createDataFrame(rows, LANDED)).collect()}
    assert got == {4: 3, 9: 1}
