"""CSV statements read from files, encoded as messages and decoded back."""

import json
import os

from ledgerlake.operators.messages import decode_messages, drop_tombstones, encode_records
from ledgerlake.sources.statements import read_statement_csv
from ledgerlake.schema import HEADER


def test_csv_round_trip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "stmt.csv")
    # An invented statement with a quoted comma, doubled quotes, blanks and a ragged row.
    text = ",".join(HEADER) + "\r\n" + 'Visa,1.23457E+14,4/15/2024,,"A, B",,-65.54,\r\n' + \
        'Visa,1,5/1/2024,,"SAY ""HI""",,0.68,\r\n' + "Visa,1,5/1/2024,,SHORT\r\n"
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    df = read_statement_csv(spark, path)
    rows = df.orderBy("line_no").collect()
    assert [r["Description 1"] for r in rows[:2]] == ["A, B", 'SAY "HI"']
    assert rows[0]["Cheque Number"] == "" and rows[0]["_corrupt_record"] is None
    assert rows[2]["_corrupt_record"] is not None
    good = df.where("_corrupt_record IS NULL").orderBy("line_no")
    values = encode_records(good)
    assert json.loads(bytes(values.first()["value"]).decode())["CAD$"] == "-65.54"
    env = values.selectExpr("CAST(NULL AS BINARY) AS key", "value", "'t' AS topic", "0 AS partition",
                            "monotonically_increasing_id() AS offset", "current_timestamp() AS timestamp", "0 AS timestampType")
    back = decode_messages(drop_tombstones(env)).orderBy("offset").collect()
    assert [r["description_1"] for r in back] == ["A, B", 'SAY "HI"'] and all(r["status"] == "ok" for r in back)
