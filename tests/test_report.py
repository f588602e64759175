"""The text report end to end: golden output, layouts, the sink's rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import report_text, rows
from tillroll.functions.render import HEADER
from tillroll.plans import jobs

# Made-up customers and sales for the test. The epochs encode, in UTC, the
# calendar parts of a small sample report; the repeated lines are intended.
CUSTOMERS = [
    "123#Alpha#1 Main St CA#00001",
    "456#Beta#2 Main St AK#00002",
    "789#Gamma#3 Main St AL#00003",
    "101112#Delta#4 Main St OR#00004",
]
SALES = [
    "1454284800#123#123456",
    "1501552800#789#123457",
    "1501552800#789#123457",
    "1501552800#789#123457",
    "1454284800#123#123456",
    "1552824000#123#123456",
    "1454324400#123#123456",
    "1470020400#456#123458",
    "1470024000#789#123459",
    "1470024000#789#123459",
    "1552798800#123#123456",
]
GOLDEN = [
    HEADER,
    "AK#####123458",
    "AK#2016#####123458",
    "AK#2016#8###123458",
    "AK#2016#8#1##123458",
    "AK#2016#8#1#3#123458",
    "AL#####617289",
    "AL#2016#####246918",
    "AL#2016#8###246918",
    "AL#2016#8#1##246918",
    "AL#2016#8#1#4#246918",
    "AL#2017#####370371",
    "AL#2017#8###370371",
    "AL#2017#8#1##370371",
    "AL#2017#8#1#2#370371",
    "CA#####617280",
    "CA#2016#####370368",
    "CA#2016#2###370368",
    "CA#2016#2#1##370368",
    "CA#2016#2#1#0#246912",
    "CA#2016#2#1#11#123456",
    "CA#2019#####246912",
    "CA#2019#3###246912",
    "CA#2019#3#17##246912",
    "CA#2019#3#17#12#123456",
    "CA#2019#3#17#5#123456",
]


def write_lines(folder: str, name: str, lines: list[str], parts: int = 1) -> str:
    """Write ``lines`` as ``parts`` text files in ``folder/name``."""
    path = os.path.join(folder, name)
    os.makedirs(path)
    for i in range(parts):
        with open(os.path.join(path, f"input-{i}.txt"), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines[i::parts]))
    return path


def test_golden_report_from_text_files(spark, out_dir):
    customers = write_lines(out_dir, "customers", CUSTOMERS)
    sales = write_lines(out_dir, "sales", SALES, parts=3)
    target = os.path.join(out_dir, "report")
    result = jobs.run_report(spark, customers, sales, target)
    assert report_text(target) == GOLDEN
    assert rows(result.orderBy("line_no")) == [(i + 1, line) for i, line in enumerate(GOLDEN)]
    assert os.path.exists(os.path.join(target, "_SUCCESS"))


def test_aligned_layout_drops_the_extra_field(spark, out_dir):
    customers = write_lines(out_dir, "customers", CUSTOMERS)
    sales = write_lines(out_dir, "sales", SALES)
    target = os.path.join(out_dir, "report")
    jobs.run_report(spark, customers, sales, target, layout="aligned")
    expected = [line.replace("#####", "####") if line.count("#") == 6 and line[3:7].isdigit() else line for line in GOLDEN]
    expected = [HEADER] + sorted(expected[1:])
    assert report_text(target) == expected
    assert all(line.count("#") == 5 for line in report_text(target))


def test_many_part_files_keep_one_header_first(spark, out_dir):
    customers = spark.createDataFrame([(c,) for c in CUSTOMERS], "value string")
    sales = spark.createDataFrame([(s,) for s in SALES], "value string").repartition(5)
    target = os.path.join(out_dir, "report")
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        jobs.report_from_lines(customers, sales, target)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)
    assert len([p for p in os.listdir(target) if p.startswith("part-")]) > 1
    assert report_text(target) == GOLDEN


def test_no_sales_gives_the_header_alone(spark, out_dir):
    customers = spark.createDataFrame([(c,) for c in CUSTOMERS], "value string")
    sales = spark.createDataFrame([], "value string")
    target = os.path.join(out_dir, "report")
    result = jobs.report_from_lines(customers, sales, target)
    assert report_text(target) == [HEADER]
    assert rows(result) == [(1, HEADER)]


def test_completed_report_is_never_overwritten(spark, out_dir):
    customers = spark.createDataFrame([(c,) for c in CUSTOMERS], "value string")
    sales = spark.createDataFrame([(s,) for s in SALES], "value string")
    target = os.path.join(out_dir, "report")
    jobs.report_from_lines(customers, sales, target)
    with pytest.raises(FileExistsError):
        jobs.report_from_lines(customers, sales, target)
    assert report_text(target) == GOLDEN


def test_existing_folders_are_never_touched(spark, out_dir):
    customers = spark.createDataFrame([(c,) for c in CUSTOMERS], "value string")
    sales = spark.createDataFrame([(s,) for s in SALES], "value string")
    target = os.path.join(out_dir, "report")
    os.mkdir(target)
    with open(os.path.join(target, "notes.txt"), "w") as fh:
        fh.write("unrelated")
    with pytest.raises(FileExistsError):
        jobs.report_from_lines(customers, sales, target)
    assert os.listdir(out_dir) == ["report"] and os.listdir(target) == ["notes.txt"]


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_malformed_customer_fails_without_sales(spark, out_dir, threshold):
    # Made-up inputs; the customer line is deliberately malformed.
    customers, sales = spark.createDataFrame([("9#a",)], "value string"), spark.createDataFrame([], "value string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        with pytest.raises(Exception, match="malformed customer line"):
            jobs.report_from_lines(customers, sales, os.path.join(out_dir, "report"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert not os.path.exists(os.path.join(out_dir, "report"))


def test_failed_job_writes_nothing(spark, out_dir):
    customers = spark.createDataFrame([(c,) for c in CUSTOMERS], "value string")
    # Made-up sale of a customer that does not exist.
    sales = spark.createDataFrame([(s,) for s in SALES + ["0#999#5"]], "value string")
    target = os.path.join(out_dir, "report")
    with pytest.raises(Exception, match="unknown customer 999"):
        jobs.report_from_lines(customers, sales, target)
    assert not os.path.exists(target)


def test_quarantined_report_sets_bad_lines_aside(spark, out_dir):
    from tillroll.sources.lines import customer_line_rejects, sale_line_rejects

    # Made-up landed lines for the test; some are deliberately malformed.
    customers = spark.createDataFrame(
        [("c.txt", i + 1, v) for i, v in enumerate(CUSTOMERS + ["9#a", "", "8#b#Q"])],
        "source_file string, line_no bigint, value string",
    )
    sales = spark.createDataFrame(
        [("s.txt", i + 1, v) for i, v in enumerate(SALES + ["0#123#1.5", "0#555#5", "x#1#1", "0#007#1"])],
        "source_file string, line_no bigint, value string",
    )
    root = os.path.join(out_dir, "q")
    result = jobs.quarantined_report(customers, sales, root)
    assert [r["line"] for r in result.orderBy("line_no").collect()] == GOLDEN
    assert report_text(os.path.join(root, "report")) == GOLDEN
    q = spark.read.parquet(os.path.join(root, "quarantine"))
    by_kind = lambda k: sorted(rows(q.where(F.col("kind") == k).select("source_file", "line_no", "value", "reason")))
    assert by_kind("customer_rejects") == sorted(rows(customer_line_rejects(customers)))
    assert by_kind("sale_rejects") == sorted(rows(sale_line_rejects(sales)))
    assert sorted(r[2] for r in by_kind("unknown_customer_sales")) == ["0#007#1", "0#555#5"]


def test_quarantined_report_reruns_after_a_stop(spark, out_dir, monkeypatch):
    customers = spark.createDataFrame([("c.txt", i + 1, v) for i, v in enumerate(CUSTOMERS)], "source_file string, line_no bigint, value string")

    def feed(bad):
        # Made-up sales lines; the last ones are deliberately malformed or beyond any calendar.
        return spark.createDataFrame([("s.txt", i + 1, v) for i, v in enumerate(SALES + bad)], "source_file string, line_no bigint, value string")

    root = os.path.join(out_dir, "q")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(jobs, "write_report", stop)
        jobs.quarantined_report(customers, feed(["0#1#x"]), root)
    assert not os.path.exists(root)
    # More lines land before the next run.
    sales = feed(["0#1#x", "9223372036854775807#123#7", "1455644064000000#123#7", "-9223372036854775808#123#7"])
    jobs.quarantined_report(customers, sales, root)
    assert report_text(os.path.join(root, "report")) == GOLDEN
    reasons = [row.reason for row in spark.read.parquet(os.path.join(root, "quarantine")).collect()]
    assert sorted(reasons) == ["amount", "epoch_range", "epoch_range", "epoch_range"]
    with pytest.raises(FileExistsError):
        jobs.quarantined_report(customers, sales, root)


@pytest.mark.parametrize("bad_customer", [True, False])
def test_malformed_line_writes_nothing(spark, out_dir, bad_customer):
    # Made-up inputs; one line is deliberately malformed.
    customers = CUSTOMERS + (["9#only-two-fields"] if bad_customer else [])
    sales = SALES + ([] if bad_customer else ["1454284800#123#12.5"])
    target = os.path.join(out_dir, "report")
    with pytest.raises(Exception, match="malformed"):
        jobs.report_from_lines(
            spark.createDataFrame([(c,) for c in customers], "value string"),
            spark.createDataFrame([(s,) for s in sales], "value string"),
            target,
        )
    assert not os.path.exists(target)
    assert not [n for n in os.listdir(out_dir) if n.startswith(".report.staging")]
