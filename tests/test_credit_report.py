"""The command-line credit report reads a lake folder and fails cleanly on a missing one."""

import os

from ledgerlake.credit_report import main


def test_cli_reads_lake_and_fails_on_missing(spark, scratch_dir, capsys):
    folder = os.path.join(scratch_dir, "landing", "topic1", "partition=0")
    os.makedirs(folder)
    # Invented lake objects: one credit below a dollar, one debit, one cut-off record.
    objects = {
        "topic1+0+0000000001.json": '{"CAD$":"0.68","Description 1":"CREDITSHOP"}',
        "topic1+0+0000000002.json": '{"CAD$":"-4","Description 1":"DEBITSHOP"}',
        "topic1+0+0000000003.json": '{"CAD$":"9400","Descr',
    }
    for name, text in objects.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)
    assert main(["--lake", os.path.join(scratch_dir, "landing")]) == 0
    out = capsys.readouterr().out
    assert "CREDITSHOP" in out and "DEBITSHOP" not in out
    assert main(["--lake", os.path.join(scratch_dir, "missing")]) == 1
