"""Shared expressions: array text, globs, positions and new ids."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import add_months, months_between
from ledgerflow.functions.ids import assign_ids
from ledgerflow.functions.ordering import with_ordinal
from ledgerflow.functions.text import array_text, base_name, contains_ignore_case, matches_glob


def test_array_text_quoting(spark):
    cases = [
        (["RAIL", "DEN HAAG"], '{RAIL,"DEN HAAG"}'),
        (["", "null", "NULL", "NuLl"], '{"","null","NULL","NuLl"}'),
        (["a,b", 'say "hi"', "back\\slash", "{x}", "tab\there"], '{"a,b","say \\"hi\\"","back\\\\slash","{x}","tab\there"}'),
        ([None, "x"], "{NULL,x}"),
        ([], "{}"),
        (None, None),
        (["ÅRHUS", "café"], "{ÅRHUS,café}"),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, a array<string>")
    got = {r.i: r.t for r in df.select("i", array_text(F.col("a")).alias("t")).collect()}
    assert got == {i: c[1] for i, c in enumerate(cases)}


def test_globs_and_base_names(spark):
    names = ["a/b/x.TAB", "x.TAB.success", "x.tab", "x.TAB.tmp", "d/Statement-7.pdf", "d/statement-7.pdf", None]
    df = spark.createDataFrame([(n,) for n in names], "p string")
    got = df.select(
        base_name(F.col("p")).alias("b"),
        matches_glob(base_name(F.col("p")), "*.TAB").alias("tab"),
        matches_glob(base_name(F.col("p")), "Statement-*.pdf").alias("card"),
    ).collect()
    assert [r.tab for r in got] == [True, False, False, False, False, False, False]
    assert [r.card for r in got] == [False, False, False, False, True, False, False]
    assert got[0].b == "x.TAB"


def test_contains_ignore_case(spark):
    df = spark.createDataFrame(
        [("Int Card Services 12",), ("INT  CARD SERVICES",), ("int card services",), (None,)], "d string"
    )
    got = [r.m for r in df.select(contains_ignore_case(F.col("d"), "INT CARD SERVICES").alias("m")).collect()]
    assert got == [True, False, True, False]


def test_with_ordinal_matches_row_number(spark):
    # Skewed groups: one group holds most rows; many range partitions, and a
    # payload column the counting step does not read.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "12")
    df = spark.range(0, 50000, numPartitions=7).select(
        F.when(F.col("id") % 10 < 7, F.lit(1)).otherwise(F.col("id") % 5).alias("g"),
        (F.col("id") * 7919 % 1009).alias("v"),
        F.col("id"),
        F.sha2(F.col("id").cast("string"), 256).alias("payload"),
    )
    got = with_ordinal(df, [F.col("v").desc(), F.col("id").asc()], group=["g"])
    expected = df.withColumn(
        "ordinal", F.row_number().over(Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("id").asc()))
    )
    assert sorted(got.select("id", "ordinal").collect()) == sorted(expected.select("id", "ordinal").collect())
    flat = with_ordinal(df, [F.col("v").asc(), F.col("id").asc()])
    positions = [(r.ordinal, r.v, r.id) for r in flat.orderBy("ordinal").collect()]
    assert [p[0] for p in positions] == list(range(1, 50001))
    assert [p[1:] for p in positions] == sorted(p[1:] for p in positions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_assign_ids_are_new_distinct_and_stable(spark):
    existing = spark.createDataFrame([(5,), (900,), (42,)], "id long")
    new = spark.range(0, 3000, numPartitions=5).select(F.col("id").alias("request_id"))
    first = {r.request_id: r.id for r in assign_ids(new, existing, ["request_id"], buckets=7).collect()}
    assert len(set(first.values())) == 3000 and min(first.values()) == 901 and max(first.values()) == 3900
    # Another partitioning of the same rows gives the same ids.
    again = assign_ids(new.repartition(11), existing, ["request_id"], buckets=7).collect()
    assert {r.request_id: r.id for r in again} == first


def test_month_helpers():
    assert add_months(__import__("datetime").date(2024, 1, 31), 1).isoformat() == "2024-02-29"
    months = months_between("2022-11", "2023-02")
    assert [m.isoformat() for m in months] == ["2022-11-01", "2022-12-01", "2023-01-01", "2023-02-01"]
