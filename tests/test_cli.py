"""The command line runs the jobs with the current session."""

from __future__ import annotations

import os

from tests.conftest import report_text, rows
from tillroll.__main__ import main
from tillroll.plans import jobs
from tillroll.sources.tables import read_table


def test_report_command(spark, out_dir):
    # Made-up customer and sales files for the test.
    os.makedirs(os.path.join(out_dir, "c"))
    os.makedirs(os.path.join(out_dir, "s"))
    with open(os.path.join(out_dir, "c", "a.txt"), "w") as fh:
        fh.write("1#Ann#1 Elm St CA\n2#Bo#2 Elm St NY#x\n")
    with open(os.path.join(out_dir, "s", "a.txt"), "w") as fh:
        fh.write("0#1#5\n3600#2#7\n")
    target = os.path.join(out_dir, "report")
    main(["report", "--customers", f"{out_dir}/c", "--sales", f"{out_dir}/s", "--output", target, "--layout", "aligned"])
    assert report_text(target) == [
        "state#year#month#day#hour#sales",
        "CA#####5",
        "CA#1970####5",
        "CA#1970#1###5",
        "CA#1970#1#1##5",
        "CA#1970#1#1#0#5",
        "NY#####7",
        "NY#1970####7",
        "NY#1970#1###7",
        "NY#1970#1#1##7",
        "NY#1970#1#1#1#7",
    ]


def test_rollup_command(spark, data_root, out_dir):
    folder = os.path.join(data_root, "sf0.001")
    target = os.path.join(out_dir, "rollup")
    main(["rollup", "--tables", folder, "--output", target])
    expected = jobs.rollup(
        read_table(spark, folder, "shoppers").select("customer_id", "address"),
        read_table(spark, folder, "purchases").select("epoch_s", "customer_id", "amount"),
    )
    assert sorted(rows(spark.read.parquet(target)), key=str) == sorted(rows(expected), key=str)
