"""Text feeds land whole, and unreadable records are set aside as they came."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from churnwise.sources import store
from churnwise.sources.schemas import RAW_TRANSACTIONS
from churnwise.sources.text_feeds import land_text_feed, parse_records, write_text_feed


def test_values_survive_and_bad_records_are_set_aside(spark, tmp_path):
    # Made-up payments with awkward texts, and one line that is no record at all.
    now = dt.datetime(2026, 9, 1, 12, 0, 0, 123456)
    rows = [("t1", "", dt.date(2026, 2, 28), Decimal("-0.10"), 'a,"b"\n\r\t \u2028c', "  Größe 日本 ", now),
            ("t2", None, None, None, None, None, None), ("t2", None, None, None, None, None, None)]
    given = spark.createDataFrame(rows, RAW_TRANSACTIONS)
    write_text_feed(given, f"{tmp_path}/feed")
    bad = [json.dumps({"transaction_id": "t3", "transaction_date": "2026-02-30", "amount": "n/a"}), "{torn"]
    spark.createDataFrame([(line,) for line in bad], "value string").write.mode("append").text(f"{tmp_path}/feed")
    for _ in range(2):
        aside = land_text_feed(spark, f"{tmp_path}/feed", "raw_transactions", f"{tmp_path}/wh", "load").collect()
    landed = store.read_snapshot(spark, f"{tmp_path}/wh/staging/raw_transactions")
    assert landed.schema == RAW_TRANSACTIONS
    assert sorted(map(tuple, landed.collect()), key=str) == sorted(rows, key=str)
    assert {(r.feed, r.row_key, tuple(r.bad_columns), r.raw_text) for r in aside} == {
        ("raw_transactions", "t3", ("transaction_date", "amount"), bad[0]),
        ("raw_transactions", None, tuple(RAW_TRANSACTIONS.names), bad[1])}


def test_a_record_is_parsed_once(spark, capsys):
    lines = spark.createDataFrame([("{}",)], "value string")
    parse_records(lines, RAW_TRANSACTIONS).where("size(bad_columns) = 0").select(*RAW_TRANSACTIONS.names).explain()
    assert capsys.readouterr().out.lower().count("from_json") == 1
