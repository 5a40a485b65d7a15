"""How large tables are spread over tasks: what is shuffled, and what a task has to hold."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kosha.operators import cleaning, market, peers
from kosha.plans import funds, investors, quality
from kosha.sources.tables import INVESTOR_TRANSACTIONS, Tables, read_table


# Jobs that compare all transactions.
TRANSACTION_JOBS = [
    investors.monthly_index_close,
    investors.sip_growth,
    investors.value_counts,
    investors.amount_by_type,
    lambda spark, root: quality.star_schema(Tables(spark, root))["fact_transactions"],
    investors.redemption_volume,
    investors.average_by_age,
    investors.monthly_transactions,
    investors.top_states,
    investors.industry_kpis,
]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeats_are_compared_after_rows_are_spread(spark, data_dir):
    tx = cleaning.clean_transactions(read_table(spark, os.path.join(data_dir, "sf0.001"), "investor_transactions"))
    read = plan(tx).rpartition("Exchange")[2]
    assert "Scan" in read and "Aggregate" not in read


def test_a_task_compares_no_more_rows_of_a_larger_table(spark, data_dir, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 200, raising=False)
    tx = cleaning.clean_transactions(read_table(spark, os.path.join(data_dir, "sf0.001"), "investor_transactions"))
    rows = [r["count"] for r in tx.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(rows) > 2000 and max(rows) < 400


@pytest.mark.parametrize("job", TRANSACTION_JOBS)
def test_jobs_compare_a_larger_table_in_more_tasks(spark, data_dir, monkeypatch, job):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 200, raising=False)
    assert "REPARTITION_BY_NUM" in plan(job(spark, os.path.join(data_dir, "sf0.001")))


@pytest.mark.parametrize("job", TRANSACTION_JOBS)
def test_jobs_do_so_with_many_shuffle_partitions_too(spark, data_dir, monkeypatch, job):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 20)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1000")
    try:
        assert "REPARTITION_BY_NUM" in plan(job(spark, os.path.join(data_dir, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_a_task_cleans_no_more_navs_of_a_larger_table(spark, data_dir, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 200)
    nav = cleaning.clean_nav(read_table(spark, os.path.join(data_dir, "sf0.001"), "nav_history"))
    # once to reduce repeats, before any are compared, and once to fill the gaps of a fund
    assert plan(nav).count("REPARTITION_BY_NUM") == plan(nav).count("Exchange") == 2
    assert "Aggregate" not in plan(nav).rpartition("Exchange")[2]


def test_texts_travel_as_one_without_loss(spark):
    # made-up rows that differ in one column only, or in where a text ends
    day, texts = dt.date(2024, 1, 1), [("a", "b"), ("ab", ""), ("", "ab"), (None, "ab"), ("-", "ab"), ("1:a", "b"), ("a", "1:b"), (None, None), ("-", "-")]
    rows = [("i", day, 1, "SIP", 5, "s", city, tier, None, "F", 1.0, "UPI", "Verified") for city, tier in texts]
    tx = spark.createDataFrame(rows + rows, INVESTOR_TRANSACTIONS)
    few = cleaning.clean_transactions(tx, ["investor_id"], ["investor_id", "amount_inr"])
    assert few.columns == ["investor_id", "amount_inr"]
    assert few.count() == cleaning.clean_transactions(tx).count() == len(texts)


def test_pairs_of_a_large_peer_group_are_spread(spark):
    groups = spark.range(60).select(F.lit("G").alias("peer_group_name"), F.concat(F.lit("C"), "id").alias("company_id"))
    names = groups.select(F.col("company_id").alias("id"), F.lower("company_id").alias("company_name")).where("id <> 'C7'")
    pairs = peers.peer_pairs(groups, names, block=5)
    assert pairs.distinct().count() == pairs.count() == 60 * 59
    assert pairs.where("company_name <=> if(company_id = 'C7', null, lower(company_id)) AND peer_name <=> if(peer_id = 'C7', null, lower(peer_id))").count() == 60 * 59
    assert max(r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()) < 60 * 59 / 4


def test_investors_are_brought_together_once(spark, data_dir, monkeypatch):
    root, by_investor = os.path.join(data_dir, "sf0.001"), "Exchange hashpartitioning(investor_id"
    held = investors.investor_holdings_value(spark, root)
    assert plan(held).count(by_investor) <= 1
    assert plan(investors.investor_returns(spark, root)).count(by_investor) <= 1
    weights = market.investor_sectors(held, market.fund_sectors(read_table(spark, root, "portfolio_holdings")))
    assert plan(weights).count(by_investor) <= 2
    staged = []
    monkeypatch.setattr(investors, "materialize", lambda df, name="table": staged.append(df) or df)
    investors.investor_dashboard(spark, root)
    assert [plan(df).count(by_investor) for df in staged] == [1]


def test_projection_reads_the_series_once(spark, data_dir):
    assert plan(funds.projection_bands(spark, os.path.join(data_dir, "sf0.001"))).count("FileScan") == 1
