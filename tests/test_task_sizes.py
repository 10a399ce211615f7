"""Plans that keep the share of one task small when tables grow."""

from carepulse.operators import register_merge
from carepulse.session import saved, spread
from carepulse.sources.tables import load
from carepulse.streaming import ops_weekly


def test_partitions_grow_with_the_number_of_rows(spark):
    rows = spark.range(1000).withColumnRenamed("id", "key")
    assert spread(rows, "key", rows_per_task=20).rdd.getNumPartitions() == 50
    assert spread(rows, "key").rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_book_is_not_shuffled_for_a_few_merged_ids(spark, capsys):
    crosswalk = saved(spark.range(50_000).selectExpr(
        "sha1(string(id)) AS patient_id", "if(id < 3, 'P1', sha1(string(id))) AS cluster_id"), "crosswalk")
    book = saved(spark.range(50_000).selectExpr("id", "sha1(string(id)) AS patient_id"), "book")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        rekeyed = register_merge.rekeyed_book(book, crosswalk)
        rekeyed.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in capsys.readouterr().out
    assert rekeyed.filter("patient_id = 'P1'").count() == 3 and rekeyed.count() == 50_000


def test_weekly_stream_deals_rows_out_before_sorting(spark, sf0001, capsys):
    ops_weekly.earliest_visits(load(spark, sf0001, "operational_logs")).explain()
    assert "REPARTITION_BY_COL" in capsys.readouterr().out


def test_weekly_sums_are_not_all_made_in_one_task(spark, sf0001, capsys):
    weeks = ops_weekly.weekly_kpis_batch(load(spark, sf0001, "operational_logs"))
    totals = ops_weekly.added_up(weeks)
    totals.explain()
    assert "Coalesce" not in capsys.readouterr().out
    assert totals.rdd.getNumPartitions() == 1 and totals.count() == weeks.count()
