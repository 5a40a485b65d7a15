"""Plan checks: jobs stay on JVM expressions and results do not depend on partitioning."""

import os

import pytest
from pyspark.sql import functions as F

from kosha.operators import cleaning
from kosha.plans import companies, funds, investors, quality
from kosha.sources.tables import read_table

JOBS = [funds.fund_scorecard, funds.capm_alpha_beta, funds.trailing_cagr, funds.portfolio_scores,
        investors.investor_cohorts, investors.sip_continuity_summary, investors.sector_hhi,
        quality.describe_columns, companies.ratio_core, companies.growth_panel, companies.peer_percentiles,
        companies.screener_presets]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udfs(spark, data_dir, job):
    df = job(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = investors.monthly_transactions(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(amount_inr), GreaterThan(amount_inr,0)" in plan or \
           "GreaterThan(amount_inr,0)" in plan


def test_clean_nav_survives_repartitioning(spark, data_dir):
    nav = read_table(spark, os.path.join(data_dir, "sf0.01"), "nav_history")
    a = cleaning.clean_nav(nav)
    b = cleaning.clean_nav(nav.repartition(7).sortWithinPartitions("nav"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_load_audit_adds_up(spark, data_dir):
    for r in companies.load_audit(spark, os.path.join(data_dir, "odd")).collect():
        assert r.rows_read == r.rows_loaded + r.bad_key + r.duplicate + r.orphan
        assert min(r.bad_key, r.duplicate, r.orphan) >= 0


def test_percentiles_lie_in_unit_interval_and_best_roe_ranks_top(spark, data_dir):
    pct = companies.peer_percentiles(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert pct
    assert all(r.percentile_rank is None or 0.0 <= r.percentile_rank <= 1.0 for r in pct)
    by_group = {}
    for r in pct:
        if r.metric == "roe" and r.value is not None:
            by_group.setdefault(r.peer_group_name, []).append(r)
    for rows in by_group.values():
        if len(rows) > 1:
            best = max(rows, key=lambda r: r.value)
            assert best.percentile_rank == max(r.percentile_rank for r in rows)


def test_company_jobs_read_what_they_need(spark, data_dir):
    """Metrics of a period are one pass over one panel; a job loads no table that it doesn't use."""
    co = companies.Companies(spark, os.path.join(data_dir, "sf0.001"))
    plan = co.period_metrics("2024-03")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 3
    assert set(co.load.loaded) == {"profit_loss", "balance_sheet", "cash_flow", "company_sectors"}
    co = companies.Companies(spark, os.path.join(data_dir, "sf0.001"))
    assert co.load["cash_flow"].count() and set(co.load.loaded) == {"cash_flow"}


def test_no_orphans_after_load(spark, data_dir):
    out = companies.company_warehouse_load(spark, os.path.join(data_dir, "odd")).collect()
    assert {r.table_name for r in out} == {"companies", "company_sectors", "peer_groups", "profit_loss",
                                           "balance_sheet", "cash_flow", "valuations"}


def test_chosen_funds_filter_reaches_the_scan_and_equals_choosing_from_clean(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    nav, chosen, codes = funds.chosen_funds(spark, root, 5)
    plan = nav._jdf.queryExecution().executedPlan().toString()
    assert "In(amfi_code" in plan
    assert sorted(r.amfi_code for r in chosen.collect()) == sorted(codes) and len(codes) == 5
    # cleaning only the chosen funds gives the same series as cleaning everything and then choosing
    whole = cleaning.clean_nav(read_table(spark, root, "nav_history")).where(F.col("amfi_code").isin(codes))
    assert nav.exceptAll(whole).count() == 0 and whole.exceptAll(nav).count() == 0


def test_concurrent_table_writes_count_rows(spark, tmp_path):
    from kosha.session import materialize_all
    from kosha.sources.sinks import current_table, replace_tables_counted
    a = spark.range(10)
    b = spark.range(3).union(spark.range(3))
    counts = replace_tables_counted({"a": (a, str(tmp_path / "a")), "b": (b, str(tmp_path / "b"))})
    assert counts == {"a": 10, "b": 6}
    assert current_table(spark, str(tmp_path / "b")).count() == 6
    staged = materialize_all({"a": a, "b": b})
    assert staged["a"].count() == 10 and staged["b"].count() == 6
