"""Seed CSV loading: byte-order mark, CRLF, quoting, empty last field, strict failure.

The account rows are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from billflow.sources.seed import load_seed


def write_bytes(content: bytes) -> str:
    folder = tempfile.mkdtemp(prefix="seed-")
    path = os.path.join(folder, "segments.csv")
    with open(path, "wb") as fh:
        fh.write(content)
    return path


def test_seed_loads_awkward_file(spark):
    text = (
        "﻿account_name,account_csn,account_type,account_segmentation\r\n"
        '"Acme, Inc.",5000000001,Named,Enterprise\r\n'
        '"The ""Best"" Co ",5000000002,Territory,\r\n'
        "Zürich AG,42,Named,Mid-Market"
    )
    rows = load_seed(spark, write_bytes(text.encode("utf-8"))).collect()
    assert [tuple(r) for r in rows] == [
        ("Acme, Inc.", 5000000001, "Named", "Enterprise"),
        ('The "Best" Co ', 5000000002, "Territory", None),
        ("Zürich AG", 42, "Named", "Mid-Market"),
    ]


def test_malformed_line_fails_the_load(spark):
    text = "account_name,account_csn,account_type,account_segmentation\r\nAcme,not-a-number,Named,X\r\n"
    with pytest.raises((PySparkException, Py4JJavaError)):
        load_seed(spark, write_bytes(text.encode("utf-8"))).collect()
