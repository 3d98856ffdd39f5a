"""CSV export round trip and the shape of the physical plans."""

import os

import pytest
from ledgers import D, day

from ledgerflow import Period
from ledgerflow.operators import report
from ledgerflow.plans import report_jobs
from ledgerflow.sources import export
from ledgerflow.sources.tables import read_ledgers


def test_csv_round_trip(spark, scratch):
    # Made-up statement rows with every kind of awkward text.
    rows = [
        (D("12.30"), "debit:bunq", "1", "Food", "Dining", None, 'He said "hi", then\nleft', day("2024-03-02"), 1),
        (D("-5.00"), "credit", "Statement-1.pdf, 0", "na", "na", "", "{RAIL,\"DEN HAAG\"}", day("2024-03-01"), 2),
        (D("0.00"), "manual", "7", " spaced ", "x\r\ny", "back\\slash", "café ÅRHUS", day("2024-03-31"), 3),
    ]
    statement = spark.createDataFrame(
        rows,
        "tx_amount decimal(18,2), source string, id string, category string, subcategory string, "
        "remarks string, description string, tx_date date, ordinal bigint",
    )
    period = Period("2024-03-01", "2024-03-31")
    path = export.write_statement_csv(statement, period, scratch)
    assert os.path.basename(path) == "2024-03-01_to_2024-03-31_all-tx.csv"
    files = [f for f in os.listdir(scratch) if not f.startswith(".")]
    assert files == ["2024-03-01_to_2024-03-31_all-tx.csv"]
    raw = open(path, encoding="utf-8", newline="").read()
    assert raw.startswith("tx_amount,source,id,category,subcategory,remarks,description,tx_date\n")
    assert '12.30,debit:bunq,1,Food,Dining,,"He said ""hi"", then\nleft",2024-03-02\n' in raw
    assert '-5.00,credit,"Statement-1.pdf, 0",na,na,"","{RAIL,""DEN HAAG""}",2024-03-01\n' in raw
    back = export.read_statement_csv(spark, path).collect()
    expected = [
        tuple(None if v is None else (str(v) if not isinstance(v, str) else v) for v in r[:8]) for r in rows
    ]
    assert sorted(tuple(r) for r in back) == sorted(expected)


def test_csv_is_read_in_blocks(spark, scratch):
    """Made-up texts with line ends and quotes, also across several blocks, come back whole."""
    texts = ["plain", "two\nlines", 'a "quoted"\n\n"end"\r\n', '"\n' * 40, "x" * 90, None, "", "last\n" * 30]
    rows = [(D("1.00"), "manual", str(i), "na", "na", texts[i % 8], texts[i * 3 % 8], day("2024-03-01"), i) for i in range(60)]
    statement = spark.createDataFrame(
        rows,
        "tx_amount decimal(18,2), source string, id string, category string, subcategory string, "
        "remarks string, description string, tx_date date, ordinal bigint",
    )
    path = export.write_statement_csv(statement, Period("2024-03-01", "2024-03-31"), scratch)
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for size in (64, 150, 1000):
            for name in before:
                spark.conf.set(name, str(size))
            back = export.read_statement_csv(spark, path)
            assert back.rdd.getNumPartitions() > 5
            assert sorted((int(r.id), r.remarks, r.description) for r in back.collect()) == [(r[8], r[5], r[6]) for r in rows]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_report_job_outputs_agree(spark, sf001):
    out = report_jobs.run_expenditure_report(spark, sf001)
    flow = out.total_flow.first().total_flow
    assert flow == sum(r.tx_amount for r in out.category_totals.collect())
    assert out.total_expenditure.first().total_expenditure == out.spend_hierarchy.filter("level = 0").first().tx_amount
    lines = open(out.csv_path, encoding="utf-8").read().count("\n")
    assert out.statement.count() <= lines - 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def statement_plan(spark, sf001):
    rows = report.statement_rows(read_ledgers(spark, sf001), Period("2024-07-01", "2024-09-30"))
    rows.collect()
    return _plan(rows)


def test_date_filters_reach_the_scans(statement_plan):
    assert "PushedFilters: [IsNotNull(tx_date), GreaterThanOrEqual(tx_date,2024-07-01)" in statement_plan
    assert "GreaterThanOrEqual(correcting_tx_date,2024-07-01)" in statement_plan
    # The card look-back reaches one month before the period start.
    assert "GreaterThanOrEqual(tx_date,2024-06-01)" in statement_plan


def test_no_python_and_no_cartesian_product(statement_plan):
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in statement_plan


def test_only_needed_columns_are_read(statement_plan):
    scans = [line for line in statement_plan.splitlines() if "debit_transactions.parquet" in line]
    assert scans and all("account" not in line and "start_balance" not in line for line in scans)
