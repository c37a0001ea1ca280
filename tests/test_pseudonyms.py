"""Exports under pseudonyms."""

import hashlib
import hmac

import pytest

from gatewaylens import jobs
from gatewaylens.operators.pseudonyms import anonymous_usage


@pytest.mark.parametrize("secret", [b"made up for the test", b"long" * 30])
def test_pseudonyms(spark, secret):
    values = ["", "unknown", "Ann", "ann", "ann ", "\u00e9\u65e5", "Ann"]
    rows = spark.createDataFrame([(v, v, v, i) for i, v in enumerate(values)], "user string, session_id string, request_id string, turns int")
    got = sorted(anonymous_usage(rows, secret).collect(), key=lambda r: r.turns)
    coded = [hmac.new(secret, v.encode(), hashlib.sha256).hexdigest() for v in values]
    assert [r.user for r in got] == values[:2] + coded[2:]
    assert [r.session_id for r in got] == [r.request_id for r in got] == values[:1] + coded[1:]


def test_export_keeps_all_other_columns(spark, tables_dir):
    found = jobs.anonymous_usage_export(spark, tables_dir)
    clean = jobs.read_table(spark, tables_dir, "usage_requests")
    assert found.columns == clean.columns
    hidden = ("user", "session_id", "request_id")
    assert found.drop(*hidden).exceptAll(clean.drop(*hidden)).count() == 0 and found.count() == clean.count()
    assert [found.select(c).distinct().count() for c in hidden] == [clean.select(c).distinct().count() for c in hidden]


def test_empty_secret_fails(spark):
    with pytest.raises(ValueError):
        anonymous_usage(spark.range(1), b"")
