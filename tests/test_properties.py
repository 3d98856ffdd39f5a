"""Properties: array text against a plain-Python renderer on generated
strings, and results that do not depend on the number of partitions."""

import re

from compare import spark_rows
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.functions.text import array_text
from ledgerflow.plans import report_jobs, worklist_jobs


def python_array_text(items):
    if items is None:
        return None

    def one(x):
        if x is None:
            return "NULL"
        if x == "" or x.upper() == "NULL" or re.search(r'[ \t\n\r\f\x0b{},"\\]', x):
            return '"' + x.replace("\\", "\\\\").replace('"', '\\"') + '"'
        return x

    return "{" + ",".join(one(x) for x in items) + "}"


element = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list('ab Z{},"\\\t\nNULnul€é')), max_size=6),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(element, max_size=4) | st.none(), min_size=1, max_size=20))
def test_array_text_matches_python(spark, arrays):
    df = spark.createDataFrame([(i, a) for i, a in enumerate(arrays)], "i int, a array<string>")
    got = {r.i: r.t for r in df.select("i", array_text(F.col("a")).alias("t")).collect()}
    assert got == {i: python_array_text(a) for i, a in enumerate(arrays)}


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(
                (
                    spark_rows(report_jobs.expenditure_statement(spark, sf001)),
                    spark_rows(worklist_jobs.card_worklist(spark, sf001)),
                    spark_rows(report_jobs.monthly_totals(spark, sf001)),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for first, second in zip(*results):
        assert sorted(first) == sorted(second)
