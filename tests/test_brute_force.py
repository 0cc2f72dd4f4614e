"""Normalization and validation agree with a record-at-a-time statement of
the rules on every landed record, in the landed tables and in the small copy
with nulls, repeated rows and repeated keys."""

import datetime as dt
import math

import pyarrow.parquet as pq
import pytest

from tenderlake import schema as S
from tenderlake.plans import feed
from tests import brute_force as B
from tests.conftest import data_root


def expected(data_dir):
    table = pq.read_table(f"{data_dir}/feed_records.parquet", columns=["record_seq", "raw_json"]).to_pylist()
    return {r["record_seq"]: B.normalize(r["raw_json"]) for r in table}


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-12)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return abs(a - b) <= dt.timedelta(microseconds=1)
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_and_values_match(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    want = expected(data_dir)
    judged = {r.record_seq: list(r.errors) for r in feed.validate_records(spark, data_dir).collect()}
    assert judged.keys() == want.keys()
    wrong = [(seq, judged[seq], want[seq][1]) for seq in want if judged[seq] != want[seq][1]]
    assert not wrong, wrong[:5]
    mismatches = []
    for row in feed.project_canonical(spark, data_dir).collect():
        values, _ = want[row.record_seq]
        for name in S.FIELD_NAMES:
            if not same(row[name], values[name]):
                mismatches.append((row.record_seq, name, row[name], values[name]))
    assert not mismatches, mismatches[:5]
