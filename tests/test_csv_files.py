"""Tests for parallel CSV reads. The malformed records are synthetic test data."""

import csv
import gzip
import io
import random

import pytest

from stockhouse.sources.archive import restore
from stockhouse.sources.feeds import PRODUCT_FEED, parse
from stockhouse.sources.warehouse import read_table
from tests.support import day, deliver, make_df


def test_parse_enforces_strict_field_types(spark):
    cases = {
        '007," a ""b"", c ",-1.50,2024-02-29 23:59:59': (
            "007",
            ' a "b", c ',
            -1.5,
            None,
        ),
        'NA,"N/A",NaN,null': (None, None, None, None),
        "short": ("short", None, None, None),
        "1,a,1,,": (None, None, None, "shape"),
        '1,"a"b': (None, None, None, "shape"),
        "1,a,1.,later": (None, None, None, "number"),
        "1,a,๑": (None, None, None, "number"),
        "1,a,1,2023-02-29 00:00:00": (None, None, None, "time"),
        "1,a,1,2024-1-1 00:00:00": (None, None, None, "time"),
    }
    header = "product_id,product_name,base_price,update_at"
    parsed_df = parse(
        make_df(spark, "product_feed", [(0, day(1), header, line) for line in cases]),
        PRODUCT_FEED,
    )
    actual = {
        row.line: (row.product_id, row.product_name, row.base_price, row.problem)
        for row in parsed_df.collect()
    }
    assert actual == cases
