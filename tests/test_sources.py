"""Readers on made-up files: JSON documents, delimited text and an in-process Derby table."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from shopscope.sources import files


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_delimited_read_keeps_header_default_with_caller_options(spark):
    folder = tempfile.mkdtemp(prefix="shopscope-csv-")
    _write(os.path.join(folder, "shoppers.csv"),
           'customer_id;first_name;email;country\n'
           '1;" Ana ";ana@example.com;United States \n'
           '2;"Lee; Jr";;\n')
    rows = files.read_delimited_shoppers(spark, folder).orderBy("customer_id").collect()
    assert [tuple(r) for r in rows] == [("1", " Ana ", "ana@example.com", "United States "),
                                        ("2", "Lee; Jr", None, None)]
