"""Company jobs: the warehouse load, quality rules, ratios, screens and peers.

Every job starts from the raw company tables and runs the same load
(standardise keys, keep one row per key, drop orphans) lazily, so each is
self-contained; ``company_warehouse_load`` also writes the loaded tables for
reuse.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha.functions.keys import standard_ticker, with_standard_period
from kosha.operators import company_rules, fundamentals, peers, prices, screening, warehouse
from kosha.plans.sql_parts import company_load_ctes, company_metric_ctes, growth_cte, period_ctes, ticker_sql
from kosha.session import materialize, materialize_all, output_path
from kosha.sources import sinks
from kosha.sources.tables import COMPANY_TABLES, STATEMENT_TABLES, Tables
from kosha.sources.warehouse import scan_table, warehouse_path

c = F.col
DEFAULT_PERIOD = "2024-03"


class MaterializedTables(dict):
    """Loaded tables written out on first use, so later plans read files, not the load's lineage.

    Only the tables a job asks for are loaded; ``write`` loads several as concurrent jobs.
    """

    def __init__(self, plans: dict[str, DataFrame]):
        super().__init__()
        self._plans = plans

    def write(self, names: Iterable[str]) -> None:
        new = {n: self._plans[n] for n in names if n not in self}
        if new:
            self.update(materialize_all(new))

    def __missing__(self, name: str) -> DataFrame:
        self.write([name])
        return self[name]


class Companies:
    """Lazily built stages of the company jobs over one table folder."""

    def __init__(self, spark: SparkSession, root: str, checkpoint: bool = True):
        self.spark = spark
        self.tables = Tables(spark, root)
        self.checkpoint = checkpoint

    @cached_property
    def load(self) -> warehouse.CompanyLoad:
        ld = warehouse.load_companies({n: self.tables[n] for n in COMPANY_TABLES})
        if self.checkpoint:
            ld.loaded = MaterializedTables(ld.loaded)
        return ld

    @classmethod
    def written(cls, spark: SparkSession, folder: str | None = None) -> Companies:
        """The same stages over an already written warehouse; raw tables are never read."""
        stages = cls(spark, "", checkpoint=False)
        stages.load = {n: scan_table(spark, n, folder=folder) for n in COMPANY_TABLES}
        return stages

    @classmethod
    def of(cls, spark: SparkSession, tables: Mapping[str, DataFrame]) -> Companies:
        """The same stages over raw tables that are given by name."""
        stages = cls(spark, "")
        stages.tables = tables
        return stages

    def use(self, *names: str) -> warehouse.CompanyLoad:
        """The load, with these of its tables ready to read."""
        if self.checkpoint:
            self.load.loaded.write(names)
        return self.load

    @cached_property
    def panel(self) -> DataFrame:
        ld = self.use("profit_loss", "balance_sheet", "cash_flow", "company_sectors")
        return fundamentals.statement_panel(ld["profit_loss"], ld["balance_sheet"], ld["cash_flow"],
                                            ld["company_sectors"])

    @cached_property
    def metrics(self) -> DataFrame:
        return fundamentals.company_metrics(self.panel)

    @cached_property
    def growth(self) -> DataFrame:
        return fundamentals.growth_panel(self.load["profit_loss"])

    def period_metrics(self, period: str) -> DataFrame:
        """Ratios, growth and quality score of every company with a P&L row for the period."""
        history = fundamentals.with_history(self.metrics.withColumnRenamed("score", "quality_score"))
        return history.where(c("year") == period)

    def frame(self, period: str) -> DataFrame:
        """The period's screen universe, written once for its percentiles and its rows."""
        ld = self.use("profit_loss", "balance_sheet", "cash_flow", "company_sectors", "valuations", "companies")
        return materialize(screening.screen_frame(self.period_metrics(period), ld["valuations"], ld["companies"], period),
                           "universe")

    def scored(self, period: str) -> DataFrame:
        return screening.with_winsorized_score(self.frame(period))


def standardize_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw company ids of the master and statements with their standard ticker."""
    t = Tables(spark, root)
    raw = t.companies.select(c("id").alias("raw_id"))
    for n in STATEMENT_TABLES:
        raw = raw.unionByName(t[n].select(c("company_id").alias("raw_id")))
    return raw.distinct().select("raw_id", standard_ticker("raw_id").alias("ticker"))


def standardize_periods(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw fiscal labels of the statements with their standard period and reject flag."""
    t = Tables(spark, root)
    raw = None
    for n in STATEMENT_TABLES:
        part = t[n].select(c("year").alias("raw_year"))
        raw = part if raw is None else raw.unionByName(part)
    return with_standard_period(raw.distinct(), "raw_year")


def company_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Whole company load, written under ``company/`` in the output folder.

    Writes the issue log of the key and statement rules (standardised rows before
    deduplication), so that a load that fails leaves its reasons behind, then the
    seven loaded tables (statements with ``fy`` and ``fy_month``), and adds the
    issues of the company rules to the log.  Checks that no written child row
    lacks its company, and returns rows read, loaded and rejected per table.
    """
    co = Companies(spark, root, checkpoint=False)
    ld = co.load
    log = output_path(spark, "company", "issue_log")
    sinks.replace_table(company_rules.key_rules(ld.standardized).unionByName(company_rules.statement_rules(ld.standardized)), log)
    loaded_rows = sinks.replace_tables_counted(
        {name: (ld.loaded[name], output_path(spark, "company", name)) for name in COMPANY_TABLES})
    written = {n: scan_table(spark, n) for n in COMPANY_TABLES}
    ld.loaded = written
    # the leverage rule needs the loaded statements
    (company_rules.company_rules(ld.standardized["companies"], co.metrics).write.mode("append")
     .parquet(sinks.current_version(spark, log)))
    fk = warehouse.foreign_key_violations({n: written[n] for n in warehouse.CHILD_TABLES},
                                          written["companies"], standardize_ids=False)
    bad = fk.where(c("orphan_rows") > 0).count()
    if bad:
        raise RuntimeError(f"{bad} written company tables hold rows without a company")
    parts = [ld.raw[n].agg(F.count(F.lit(1)).alias("rows_read")).select(F.lit(n).alias("table_name"), "rows_read")
             for n in COMPANY_TABLES]
    reads = parts[0]
    for p in parts[1:]:
        reads = reads.unionByName(p)
    loaded = spark.createDataFrame(list(loaded_rows.items()), "table_name string, rows_loaded long")
    return reads.join(loaded, "table_name").select(
        "table_name", "rows_read", "rows_loaded", (c("rows_read") - c("rows_loaded")).alias("rows_rejected"))


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows loaded and rejected per company table, rejects split by reason."""
    return Companies(spark, root, checkpoint=False).load.audit()


def dq_key_rules(spark: SparkSession, root: str) -> DataFrame:
    """Critical key issues: duplicate ids and periods, orphans, missing keys."""
    return company_rules.key_rules(Companies(spark, root, checkpoint=False).load.standardized)


def dq_statement_rules(spark: SparkSession, root: str) -> DataFrame:
    """Warning-level statement consistency issues."""
    return company_rules.statement_rules(Companies(spark, root, checkpoint=False).load.standardized)


def dq_company_rules(spark: SparkSession, root: str) -> DataFrame:
    """Warning-level issues on company master rows and leverage."""
    co = Companies(spark, root)
    return company_rules.company_rules(co.load.standardized["companies"], co.metrics)


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Raw child rows whose company is missing from the master, per child table."""
    t = Tables(spark, root)
    return warehouse.foreign_key_violations({n: t[n] for n in warehouse.CHILD_TABLES}, t.companies)


def ratio_core(spark: SparkSession, root: str) -> DataFrame:
    """Profitability, return, leverage, coverage and turnover ratios per company period."""
    return fundamentals.ratio_core(Companies(spark, root).panel)


def store_ratios(spark: SparkSession, tables: Mapping[str, DataFrame], path: str) -> None:
    """Write the ratios of a delivery of raw company tables as the stored table at ``path``, one partition per period."""
    sinks.replace_table(fundamentals.ratio_core(Companies.of(spark, tables).panel), path, ["year"])


def refresh_ratios(spark: SparkSession, tables: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Bring the stored ratios up to date with a new delivery and report the company periods that have changed.

    Only periods with a change are replaced.  ``changed`` names the columns that
    differ, and return on equity and debt to equity are given before and after.
    The same delivery again reports nothing and writes nothing.
    """
    new = materialize(fundamentals.ratio_core(Companies.of(spark, tables).panel), "ratios")
    stored = sinks.current_table(spark, path).select(*new.columns)
    values = new.columns[2:]
    both = stored.select("company_id", "year", F.struct(*values).alias("old")).join(
        new.select("company_id", "year", F.struct(*values).alias("new")), ["company_id", "year"], "full")
    differing = F.array_compact(F.array(*[F.when(~c(f"old.{v}").eqNullSafe(c(f"new.{v}")), F.lit(v)) for v in sorted(values)]))
    report = materialize(both.select(
        "company_id", "year", differing.alias("changed"), c("old.roe").alias("roe_before"), c("new.roe").alias("roe_after"),
        c("old.debt_to_equity").alias("debt_to_equity_before"), c("new.debt_to_equity").alias("debt_to_equity_after"),
        c("new").isNull().alias("gone"), c("old").isNull().alias("added"))
        .where((F.size("changed") > 0) | c("gone") | c("added")), "changes")
    periods = [r.year for r in report.select("year").distinct().collect()]
    if report.where("gone").select("year").distinct().join(new.select("year"), "year", "left_anti").count():
        sinks.replace_table(new, path, ["year"])  # a period has no company left
    elif periods:
        sinks.replace_partitions(new.where(c("year").isin(periods)), path, ["year"])
    return report.drop("gone", "added")


def cash_flow_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Cash-flow quality, capex intensity, free cash flow and allocation pattern per period."""
    return fundamentals.cash_flow_kpis(Companies(spark, root).panel)


def growth_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Growth of sales, profit and share price beside return on equity per loaded company, for its latest fiscal period.

    Replaces ``company/analysis``, and ``company/stock_prices`` with one price
    per loaded company and date.  A company without statements or without a
    price that far back has NULLs there.
    """
    co = Companies(spark, root)
    ld = co.use("companies", "profit_loss", "balance_sheet", "cash_flow", "company_sectors")
    companies = ld["companies"].select(c("id").alias("company_id"))
    path = output_path(spark, "company", "stock_prices")
    sinks.replace_table(prices.daily_prices(co.tables.stock_prices).join(companies, "company_id", "left_semi"), path)
    latest = (ld["profit_loss"].where(c("year") != "TTM").groupBy("company_id").agg(F.max("year").alias("year"))
              .join(co.growth, ["company_id", "year"]).join(co.metrics.select("company_id", "year", "roe"), ["company_id", "year"]))
    table = (companies.join(latest, "company_id", "left")
             .join(prices.price_growth(sinks.current_table(spark, path)), "company_id", "left")
             .select("company_id", "year", "sales_cagr_3y", "sales_cagr_5y", "net_profit_cagr_3y", "net_profit_cagr_5y",
                     "price_cagr_3y", "price_cagr_5y", "roe"))
    path = output_path(spark, "company", "analysis")
    sinks.replace_table(table, path)
    return sinks.current_table(spark, path)


def growth_panel(spark: SparkSession, root: str) -> DataFrame:
    """3, 5 and 10 year growth of sales, net profit and EPS per company period."""
    return Companies(spark, root).growth


def quality_points(spark: SparkSession, root: str) -> DataFrame:
    """Banded quality score out of 100 per company period."""
    return Companies(spark, root).metrics.select("company_id", "year", "score")


def cfo_quality_average(spark: SparkSession, root: str) -> DataFrame:
    """Average cash conversion per company with its band."""
    ld = Companies(spark, root).use("profit_loss", "cash_flow")
    return fundamentals.cfo_quality_average(ld["profit_loss"], ld["cash_flow"])


def capital_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Cash-flow signs and allocation label for every loaded cash-flow row."""
    return fundamentals.capital_allocation(Companies(spark, root).load["cash_flow"])


def financial_ratio_table(spark: SparkSession, root: str) -> DataFrame:
    """Whole ratio table, replacing ``company/financial_ratios`` (partitioned by period)."""
    co = Companies(spark, root)
    table = fundamentals.financial_ratios(co.panel, co.growth)
    path = output_path(spark, "company", "financial_ratios")
    sinks.replace_table(table, path, partition_by=["year"])
    return sinks.current_table(spark, path)


def margin_reconciliation(spark: SparkSession, root: str, tol: float = 1.0) -> DataFrame:
    """Periods whose computed operating margin differs from the reported one by more than ``tol``."""
    co = Companies(spark, root)
    j = co.metrics.select("company_id", "year", c("op_margin").alias("computed"), c("opm_percentage").alias("reported"))
    return j.where(F.abs(c("computed") - c("reported")) > tol).select(
        "company_id", "year", "computed", "reported", (c("computed") - c("reported")).alias("difference"))


def return_reconciliation(spark: SparkSession, root: str, tol: float = 5.0) -> DataFrame:
    """Companies whose latest computed ROE or ROCE differs from the master figure by more than ``tol``."""
    co = Companies(spark, root)
    rc = fundamentals.ratio_core(co.panel).where(c("year") != "TTM")
    latest = rc.groupBy("company_id").agg(F.max(F.struct("year", "roe", "roce")).alias("_l"))
    master = co.load["companies"].select(c("id").alias("company_id"), "roe_percentage", "roce_percentage")
    j = latest.join(master, "company_id")
    items = F.array(
        F.struct(F.lit("ROE").alias("metric"), c("_l.roe").alias("computed"), c("roe_percentage").alias("stated")),
        F.struct(F.lit("ROCE").alias("metric"), c("_l.roce").alias("computed"),
                 c("roce_percentage").alias("stated")))
    long = j.select("company_id", c("_l.year").alias("year"), F.inline(items))
    hit = long.where(F.abs(c("computed") - c("stated")) > tol)
    reason = F.when((c("metric") == "ROE") & (c("stated") < 1), "data source issue").otherwise("version difference")
    return hit.withColumn("reason", reason)


def balance_discrepancies(spark: SparkSession, root: str, tol: float = 1.0) -> DataFrame:
    """Balance sheets whose assets differ from capital + reserves + borrowings + other liabilities."""
    bs = Companies(spark, root).load["balance_sheet"]
    s = c("equity_capital") + c("reserves") + c("borrowings") + c("other_liabilities")
    out = bs.select("company_id", "year", "total_assets", s.alias("liabilities_sum"),
                    (c("total_assets") - s).alias("gap"))
    return out.where(F.abs(c("gap")) > tol).orderBy(F.abs(c("gap")).desc(), "company_id", "year")


def unified_statements(spark: SparkSession, root: str) -> DataFrame:
    """Periods present in all three statements, key figures, newest first within a company."""
    ld = Companies(spark, root).use("profit_loss", "balance_sheet", "cash_flow")
    j = (ld["profit_loss"].select("company_id", "year", "sales", "net_profit")
         .join(ld["balance_sheet"].select("company_id", "year", "total_assets", "borrowings"), ["company_id", "year"])
         .join(ld["cash_flow"].select("company_id", "year", "operating_activity", "net_cash_flow"),
               ["company_id", "year"]))
    return j.orderBy("company_id", c("year").desc())


def companies_by_sector(spark: SparkSession, root: str) -> DataFrame:
    """Number of loaded companies per broad sector (NULL for companies without one)."""
    ld = Companies(spark, root).use("companies", "company_sectors")
    sec = ld["company_sectors"].select("company_id", F.trim(c("broad_sector")).alias("broad_sector"))
    j = ld["companies"].select(c("id").alias("company_id")).join(sec, "company_id", "left")
    return j.groupBy("broad_sector").agg(F.count(F.lit(1)).alias("companies"))


def _period_counts(co: Companies) -> DataFrame:
    co.use("profit_loss", "companies")
    pl = co.load["profit_loss"].groupBy("company_id").agg(F.count(F.lit(1)).alias("periods"))
    comp = co.load["companies"].select(c("id").alias("company_id"))
    return comp.join(pl, "company_id", "left").select(
        "company_id", F.coalesce(c("periods"), F.lit(0)).cast("long").alias("periods"))


def history_coverage(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` loaded companies with the fewest P&L periods, zero included."""
    return _period_counts(Companies(spark, root)).orderBy("periods", "company_id").limit(n)


def short_history(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Loaded companies with at least one and fewer than ``n`` P&L periods."""
    p = _period_counts(Companies(spark, root))
    return p.where((c("periods") >= 1) & (c("periods") < n))


def top_margins(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Company periods with the highest operating margin among positive sales."""
    from kosha.functions.numeric import half_away
    ld = Companies(spark, root).use("profit_loss", "companies")
    pl = ld["profit_loss"].where((c("sales") > 0) & c("operating_profit").isNotNull())
    m = pl.select("company_id", "year", half_away(c("operating_profit") / c("sales") * 100.0).alias("margin"))
    names = ld["companies"].select(c("id").alias("company_id"), "company_name")
    top = m.orderBy(c("margin").desc(), "company_id", "year").limit(n)
    return top.join(names, "company_id", "left").select("company_id", "year", "company_name", "margin")


def sector_price_volume(spark: SparkSession, root: str) -> DataFrame:
    """Mean closing price and traded volume per broad sector (NULL for companies without one).

    A company's price counts once for each date; rows sent again differ only in
    their adjusted close.  Missing closes and those that aren't positive are left out.
    """
    co = Companies(spark, root)
    prices = (co.tables.stock_prices.where(c("close_price") > 0)
              .groupBy(standard_ticker("company_id").alias("company_id"), "price_date")
              .agg(F.max("close_price").alias("close_price"), F.max("volume").alias("volume")))
    sectors = co.load["company_sectors"].select("company_id", F.trim(c("broad_sector")).alias("broad_sector"))
    return prices.join(sectors, "company_id", "left").groupBy("broad_sector").agg(
        F.count_distinct("company_id").alias("companies"), F.count(F.lit(1)).alias("observations"),
        F.avg("close_price").alias("avg_close"), F.avg("volume").alias("avg_volume"))


def company_notes(spark: SparkSession, root: str) -> DataFrame:
    """Pros and cons per company as ``(company_id, company_name, type, text)`` rows.

    The tables carry no analyst notes, so notes are derived from the latest
    non-TTM ratios and the master's stated returns: strong or weak returns,
    leverage, coverage and cash conversion.
    """
    co = Companies(spark, root)
    m = co.metrics.where(c("year") != "TTM")
    latest = m.groupBy("company_id").agg(F.max_by(F.struct(
        "year", "roe", "roce", "debt_to_equity", "icr_label", "cfo_quality"), "year").alias("l"))
    names = co.load["companies"].select(c("id").alias("company_id"), "company_name", "roe_percentage")
    j = latest.join(names, "company_id")
    notes = F.array(
        F.when(c("l.roe") >= 15, F.struct(F.lit("pro").alias("type"), F.format_string(
            "Return on equity of %.2f%% in %s", c("l.roe"), c("l.year")).alias("text"))),
        F.when(c("l.roe") < 10, F.struct(F.lit("con").alias("type"), F.format_string(
            "Low return on equity of %.2f%% in %s", c("l.roe"), c("l.year")).alias("text"))),
        F.when(c("l.roce") >= 20, F.struct(F.lit("pro").alias("type"), F.format_string(
            "Return on capital employed of %.2f%%", c("l.roce")).alias("text"))),
        F.when(c("l.debt_to_equity") < 0.5, F.struct(F.lit("pro").alias("type"), F.format_string(
            "Low debt to equity of %.2f", c("l.debt_to_equity")).alias("text"))),
        F.when(c("l.debt_to_equity") > 2, F.struct(F.lit("con").alias("type"), F.format_string(
            "High debt to equity of %.2f", c("l.debt_to_equity")).alias("text"))),
        F.when(c("l.icr_label") == "Debt Free", F.struct(F.lit("pro").alias("type"),
                                                        F.lit("Company is almost debt free").alias("text"))),
        F.when(c("l.icr_label") == "At Risk", F.struct(F.lit("con").alias("type"),
                                                      F.lit("Interest cover below 1.5").alias("text"))),
        F.when(c("l.cfo_quality") < 0.5, F.struct(F.lit("con").alias("type"), F.format_string(
            "Operating cash flow only %.2f times net profit", c("l.cfo_quality")).alias("text"))),
    )
    return j.select("company_id", "company_name", F.inline(F.array_compact(notes)))


def screen_universe(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """One period's ratios per company with valuation, sector and name."""
    return screening.screen_universe(Companies(spark, root).frame(period))


def winsorized_score(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Winsorised 0-100 screener score per company of the period's universe."""
    return Companies(spark, root).scored(period).select("company_id", "score")


DEFAULT_FILTERS = screening.PRESETS["quality_compounder"]


def stock_screen(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD,
                 filters: dict | None = None) -> DataFrame:
    """Companies passing all filters (default: the quality-compounder preset; an empty map: all), by score."""
    return screening.stock_screen(Companies(spark, root).scored(period), DEFAULT_FILTERS if filters is None else filters)


def screener_presets(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD,
                     presets: Mapping[str, Mapping] = screening.PRESETS) -> DataFrame:
    """Preset screens (the six built-in ones, or the caller's own).

    Each preset's hits are also written with their figures and score, as one
    folder per preset under ``screens/``.
    """
    out = materialize(screening.screen_presets(Companies(spark, root).scored(period), presets), "screens")
    sinks.write_by_group(out, output_path(spark, "screens", period), "preset")
    return out.select("preset", "company_id", "hits", "status")


def read_presets(spark: SparkSession, path: str) -> dict[str, dict]:
    """Presets from a JSON file that maps each name to its filters, such as ``{"cheap": {"pe_max": 15}}``."""
    return json.loads(spark.read.text(path, wholetext=True).first()[0])


def screener_report(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD,
                    presets: Mapping[str, Mapping] = screening.PRESETS) -> DataFrame:
    """Every company passing each preset with its figures, score and position.

    The rows are also written as one folder per preset under ``screener_report/``,
    and ``screener_status/`` tells the number of hits of every preset.
    """
    scored = materialize(Companies(spark, root).scored(period), "scored")
    out = materialize(screening.screener_report(scored, presets), "report")
    sinks.write_by_group(out, output_path(spark, "screener_report", period), "preset")
    status = screening.screen_presets(scored, presets).select("preset", "hits", "status").distinct()
    sinks.write_csv(status, output_path(spark, "screener_status", period))
    return out


def company_overview(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Whole company run: write the warehouse once, then sum up each company from the written tables."""
    company_warehouse_load(spark, root)
    return warehouse_overview(spark, period)


def warehouse_overview(spark: SparkSession, period: str = DEFAULT_PERIOD, folder: str | None = None) -> DataFrame:
    """Returns, score, passed presets and peer rank per company, from a written warehouse alone.

    Writes the ratio table and the peer percentiles beside the tables they come from.
    """
    co = Companies.written(spark, folder)
    sinks.replace_table(fundamentals.financial_ratios(co.panel, co.growth), warehouse_path(spark, "financial_ratios", folder), ["year"])
    sinks.replace_table(_percentiles(co, period).drop("is_benchmark"), warehouse_path(spark, "peer_percentiles", folder))
    ranks = scan_table(spark, "peer_percentiles", folder=folder).groupBy("company_id").agg(
        F.count_distinct("peer_group_name").alias("peer_groups"),
        F.max(F.when(c("metric") == "roe", c("percentile_rank"))).alias("roe_percentile"))
    own = co.scored(period).select("company_id", "roe", "debt_to_equity", "score",
                                   screening.passed_presets(screening.PRESETS).alias("presets"))
    return own.join(ranks, "company_id", "left").select(
        *own.columns, F.coalesce("peer_groups", F.lit(0)).alias("peer_groups"), "roe_percentile")


def screen_backtest(spark: SparkSession, root: str, presets: Mapping[str, Mapping] = screening.PRESETS) -> DataFrame:
    """How the preset screens would have done: share price returns of each period's hits in the following year.

    Shares are bought three months after the period has closed, when its results are known.
    """
    co = Companies(spark, root)
    ld = co.use("profit_loss", "balance_sheet", "cash_flow", "company_sectors", "valuations")
    periods = fundamentals.with_history(co.metrics).where(c("year") != "TTM").join(
        ld["valuations"].select("company_id", "year", "pe_ratio", "pb_ratio", "dividend_yield_pct"), ["company_id", "year"], "left")
    bought = periods.withColumn("month", F.add_months(F.to_date(F.concat("year", F.lit("-01"))), 3))
    returns = prices.yearly_returns(prices.daily_prices(co.tables.stock_prices))
    return screening.preset_returns(bought.join(returns, ["company_id", "month"], "left").withColumnRenamed("year", "period"), presets)


def threshold_flags(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD,
                    filters: dict | None = None) -> DataFrame:
    """Pass/fail per screen hit and plain threshold, without exemptions."""
    return screening.threshold_flags(Companies(spark, root).frame(period), DEFAULT_FILTERS if filters is None else filters)


def _percentiles(co: Companies, period: str) -> DataFrame:
    ld = co.use("profit_loss", "balance_sheet", "cash_flow", "company_sectors", "peer_groups")
    return peers.peer_percentiles(ld["peer_groups"], co.period_metrics(period), period)


def peer_percentiles(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Peer-group percentiles of ten metrics, replacing ``company/peer_percentiles``."""
    out = _percentiles(Companies(spark, root), period).drop("is_benchmark")
    path = output_path(spark, "company", "peer_percentiles")
    sinks.replace_table(out, path)
    return sinks.current_table(spark, path)


def peer_profile(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Eight metrics per company scaled 0-100 against the peer-group mean."""
    co = Companies(spark, root)
    return peers.peer_profile(co.load["peer_groups"], co.period_metrics(period))


def peer_comparison(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Member values, percentiles and bands with a median row, one folder per peer group."""
    out = materialize(peers.peer_comparison(_percentiles(Companies(spark, root), period)), "peers")
    sinks.write_by_group(out, output_path(spark, "peers", period), "peer_group_name")
    return out


def quality_preview(spark: SparkSession, root: str) -> DataFrame:
    """Distinct high-return, low-leverage (company, ROE, D/E) outside TTM, by ROE."""
    rc = fundamentals.ratio_core(Companies(spark, root).panel)
    sel = rc.where((c("year") != "TTM") & (c("roe") > 15) & (c("debt_to_equity") < 1))
    return sel.select("company_id", "roe", "debt_to_equity").distinct().orderBy(c("roe").desc(), "company_id")


def peer_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Company to peer pairs per peer group, with names; members that aren't loaded have none."""
    ld = Companies(spark, root).use("companies")
    return peers.peer_pairs(materialize(ld.deduped["peer_groups"], "members"), ld["companies"])


# ------------------------------------------------------------------ results as SQL

STANDARDIZE_TICKERS_SQL = f"""
SELECT raw_id, {ticker_sql('raw_id')} AS ticker FROM (
  SELECT id AS raw_id FROM companies UNION SELECT company_id FROM profit_loss
  UNION SELECT company_id FROM balance_sheet UNION SELECT company_id FROM cash_flow)"""

STANDARDIZE_PERIODS_SQL = "WITH " + period_ctes("p", """(
  SELECT year AS raw_year FROM profit_loss UNION SELECT year FROM balance_sheet UNION SELECT year FROM cash_flow)""",
                                                "raw_year") + "\nSELECT raw_year, period, rejected FROM p"

_AUDIT_TABLES = {"companies": ("id", None), "company_sectors": ("company_id", None),
                 "peer_groups": ("company_id", "peer_group_name"), "profit_loss": ("company_id", "year"),
                 "balance_sheet": ("company_id", "year"), "cash_flow": ("company_id", "year"),
                 "valuations": ("company_id", "year")}


def _audit_sql() -> str:
    rows = []
    for t, (k, k2) in _AUDIT_TABLES.items():
        bad = f"{k} IS NULL" + (f" OR {k2} IS NULL" if k2 else "")
        kept = f"l_{t}" if t == "companies" else f"d_{t}"
        rows.append(f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM std_{t}) AS rows_read,
  (SELECT count(*) FROM l_{t}) AS rows_loaded, (SELECT count(*) FROM std_{t} WHERE {bad}) AS bad_key,
  (SELECT count(*) FROM std_{t} WHERE NOT ({bad})) - (SELECT count(*) FROM {kept}) AS duplicate,
  (SELECT count(*) FROM {kept}) - (SELECT count(*) FROM l_{t}) AS orphan""")
    return "WITH " + company_load_ctes() + ",\naudit AS (" + "\nUNION ALL\n".join(rows) + ")"


LOAD_AUDIT_SQL = _audit_sql() + "\nSELECT * FROM audit"
COMPANY_WAREHOUSE_LOAD_SQL = _audit_sql() + """
SELECT table_name, rows_read, rows_loaded, rows_read - rows_loaded AS rows_rejected FROM audit"""

FOREIGN_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, count(*) AS orphan_rows, count(DISTINCT k) AS orphan_companies FROM (
  SELECT {ticker_sql('company_id')} AS k FROM {t}) WHERE k IS NOT NULL
  AND k NOT IN (SELECT {ticker_sql('id')} FROM companies WHERE {ticker_sql('id')} IS NOT NULL)"""
                                                  for t in ("company_sectors", "peer_groups", "profit_loss",
                                                            "balance_sheet", "cash_flow", "valuations"))

_M = "WITH " + company_metric_ctes()

RATIO_CORE_SQL = _M + """
SELECT company_id, year, net_margin, op_margin, roe, roce, roa, debt_to_equity, leverage_flag, interest_coverage,
       icr_label, net_debt, asset_turnover FROM metrics"""

CASH_FLOW_KPIS_SQL = _M + """
SELECT company_id, year, fcf, capex, cfo_quality, cfo_quality_label, capex_intensity, capex_label, fcf_conversion,
       allocation_pattern FROM metrics"""

QUALITY_POINTS_SQL = _M + "\nSELECT company_id, year, score FROM metrics"

GROWTH_PANEL_SQL = "WITH " + company_load_ctes() + ",\n" + growth_cte() + "\nSELECT * FROM growth"

GROWTH_ANALYSIS_SQL = _M + ",\n" + growth_cte() + f""",
daily AS (SELECT {ticker_sql('company_id')} AS company_id, price_date, max(adjusted_close) AS price FROM stock_prices
          WHERE adjusted_close > 0 AND NOT isnan(adjusted_close) GROUP BY 1, 2),
ends AS (SELECT company_id, max(price_date) AS last_date, max_by(price, price_date) AS last_price FROM daily GROUP BY 1),
starts AS (SELECT e.company_id, n, max(d.price_date) AS first_date, max_by(d.price, d.price_date) AS first_price
           FROM ends e CROSS JOIN (VALUES (3), (5)) y(n) JOIN daily d
             ON d.company_id = e.company_id AND d.price_date <= e.last_date - to_years(n) GROUP BY 1, 2),
moves AS (SELECT company_id, n, (pow(last_price / first_price, 365.25 / date_diff('day', first_date, last_date)) - 1) * 100 AS g
          FROM starts JOIN ends USING (company_id)),
latest AS (SELECT company_id, max(year) AS year FROM l_profit_loss WHERE year <> 'TTM' GROUP BY 1)
SELECT c.id AS company_id, l.year, g.sales_cagr_3y, g.sales_cagr_5y, g.net_profit_cagr_3y, g.net_profit_cagr_5y,
       m3.g AS price_cagr_3y, m5.g AS price_cagr_5y, m.roe
FROM l_companies c LEFT JOIN latest l ON l.company_id = c.id
LEFT JOIN growth g ON g.company_id = c.id AND g.year = l.year
LEFT JOIN metrics m ON m.company_id = c.id AND m.year = l.year
LEFT JOIN moves m3 ON m3.company_id = c.id AND m3.n = 3
LEFT JOIN moves m5 ON m5.company_id = c.id AND m5.n = 5"""

CFO_QUALITY_AVERAGE_SQL = "WITH " + company_load_ctes() + """,
a AS (SELECT p.company_id, avg(CASE WHEN p.net_profit <> 0 THEN c.operating_activity / p.net_profit END) AS q
      FROM l_profit_loss p LEFT JOIN l_cash_flow c USING (company_id, year) GROUP BY 1)
SELECT company_id, q AS avg_cfo_quality,
       CASE WHEN q IS NULL THEN '' WHEN q > 1 THEN 'High Quality' WHEN q >= 0.5 THEN 'Moderate'
            ELSE 'Accrual Risk' END AS label FROM a"""

_SIGN = "CASE WHEN {c} IS NULL THEN NULL WHEN {c} >= 0 THEN '+' ELSE '-' END"
CAPITAL_ALLOCATION_SQL = "WITH " + company_load_ctes() + f""",
s AS (SELECT company_id, year, {_SIGN.format(c='operating_activity')} AS cfo_sign,
             {_SIGN.format(c='investing_activity')} AS cfi_sign, {_SIGN.format(c='financing_activity')} AS cff_sign
      FROM l_cash_flow)
SELECT *, CASE WHEN cfo_sign IS NULL OR cfi_sign IS NULL OR cff_sign IS NULL THEN 'Unknown'
  ELSE CASE cfo_sign || cfi_sign || cff_sign
    WHEN '+--' THEN 'Reinvestor' WHEN '++-' THEN 'Liquidating Assets' WHEN '-++' THEN 'Distress Signal'
    WHEN '--+' THEN 'Growth Funded by Debt' WHEN '+++' THEN 'Cash Accumulator' WHEN '---' THEN 'Pre-Revenue'
    WHEN '+-+' THEN 'Mixed' WHEN '-+-' THEN 'Restructuring' END END AS pattern FROM s"""

MARGIN_RECONCILIATION_SQL = _M + """
SELECT m.company_id, m.year, m.op_margin AS computed, p.opm_percentage AS reported,
       m.op_margin - p.opm_percentage AS difference
FROM metrics m JOIN l_profit_loss p USING (company_id, year)
WHERE abs(m.op_margin - p.opm_percentage) > 1"""

RETURN_RECONCILIATION_SQL = _M + """,
latest AS (SELECT company_id, max(year) AS year FROM metrics WHERE year <> 'TTM' GROUP BY 1),
r AS (SELECT m.company_id, m.year, m.roe, m.roce FROM metrics m JOIN latest USING (company_id, year)),
long AS (SELECT r.company_id, r.year, 'ROE' AS metric, r.roe AS computed, c.roe_percentage AS stated
         FROM r JOIN l_companies c ON c.id = r.company_id
         UNION ALL
         SELECT r.company_id, r.year, 'ROCE', r.roce, c.roce_percentage FROM r JOIN l_companies c ON c.id = r.company_id)
SELECT *, CASE WHEN metric = 'ROE' AND stated < 1 THEN 'data source issue' ELSE 'version difference' END AS reason
FROM long WHERE abs(computed - stated) > 5"""

BALANCE_DISCREPANCIES_SQL = "WITH " + company_load_ctes() + """
SELECT company_id, year, total_assets, equity_capital + reserves + borrowings + other_liabilities AS liabilities_sum,
       total_assets - (equity_capital + reserves + borrowings + other_liabilities) AS gap
FROM l_balance_sheet WHERE abs(total_assets - (equity_capital + reserves + borrowings + other_liabilities)) > 1
ORDER BY abs(gap) DESC"""

UNIFIED_STATEMENTS_SQL = "WITH " + company_load_ctes() + """
SELECT p.company_id, p.year, p.sales, p.net_profit, b.total_assets, b.borrowings, c.operating_activity,
       c.net_cash_flow
FROM l_profit_loss p JOIN l_balance_sheet b USING (company_id, year) JOIN l_cash_flow c USING (company_id, year)"""

COMPANIES_BY_SECTOR_SQL = "WITH " + company_load_ctes() + """
SELECT trim(s.broad_sector) AS broad_sector, count(*) AS companies
FROM l_companies c LEFT JOIN l_company_sectors s ON s.company_id = c.id GROUP BY 1"""

_PERIODS = "WITH " + company_load_ctes() + """,
pc AS (SELECT c.id AS company_id, count(p.year) AS periods
       FROM l_companies c LEFT JOIN l_profit_loss p ON p.company_id = c.id GROUP BY 1)"""
HISTORY_COVERAGE_SQL = _PERIODS + "\nSELECT * FROM pc ORDER BY periods, company_id LIMIT 10"
SHORT_HISTORY_SQL = _PERIODS + "\nSELECT * FROM pc WHERE periods >= 1 AND periods < 5"

TOP_MARGINS_SQL = "WITH " + company_load_ctes() + """
SELECT p.company_id, p.year, c.company_name, round(p.operating_profit / p.sales * 100, 2) AS margin
FROM l_profit_loss p LEFT JOIN l_companies c ON c.id = p.company_id
WHERE p.sales > 0 AND p.operating_profit IS NOT NULL ORDER BY margin DESC, p.company_id, p.year LIMIT 5"""

QUALITY_PREVIEW_SQL = _M + """
SELECT DISTINCT company_id, roe, debt_to_equity FROM metrics
WHERE year <> 'TTM' AND roe > 15 AND debt_to_equity < 1 ORDER BY roe DESC"""

PEER_PAIRS_SQL = "WITH " + company_load_ctes() + """
SELECT a.peer_group_name, a.company_id, b.company_id AS peer_id, ca.company_name, cb.company_name AS peer_name
FROM d_peer_groups a JOIN d_peer_groups b ON a.peer_group_name = b.peer_group_name AND a.company_id <> b.company_id
LEFT JOIN l_companies ca ON ca.id = a.company_id LEFT JOIN l_companies cb ON cb.id = b.company_id"""

_FRAME = _M + ",\n" + growth_cte() + """,
frame AS (
  SELECT m.*, g.sales_cagr_3y, g.sales_cagr_5y, g.net_profit_cagr_5y, g.eps_cagr_5y,
         v.pe_ratio, v.pb_ratio, v.dividend_yield_pct, pr.debt_to_equity AS prior_debt_to_equity, c.company_name
  FROM metrics m
  LEFT JOIN growth g USING (company_id, year)
  LEFT JOIN l_valuations v USING (company_id, year)
  LEFT JOIN metrics pr ON pr.company_id = m.company_id AND pr.fy = m.fy - 1 AND pr.fy_month = m.fy_month
  LEFT JOIN l_companies c ON c.id = m.company_id
  WHERE m.year = '2024-03')"""

SCREEN_UNIVERSE_SQL = _FRAME + """
SELECT company_id, company_name, broad_sector, sales, roe, debt_to_equity, interest_coverage, icr_label, fcf,
       pe_ratio, pb_ratio, dividend_yield_pct FROM frame"""


def _score_sql() -> str:
    ms = {"roe": 0.15, "roce": 0.10, "net_margin": 0.10, "fcf": 0.15, "cfo_quality": 0.10, "sales_cagr_5y": 0.10,
          "net_profit_cagr_5y": 0.10, "debt_to_equity": 0.10, "interest_coverage": 0.05}
    bounds = ", ".join(f"quantile_cont(coalesce({m}, 0), 0.1) AS lo_{m}, quantile_cont(coalesce({m}, 0), 0.9) AS hi_{m}, "
                       f"count({m}) AS n_{m}" for m in ms)
    terms, used = [], []
    for m, w in ms.items():
        v = f"coalesce({m}, 0)"
        sc = f"(CASE WHEN hi_{m} = lo_{m} THEN 50.0 ELSE (least(greatest({v}, lo_{m}), hi_{m}) - lo_{m}) / (hi_{m} - lo_{m}) * 100 END)"
        if m == "debt_to_equity":
            sc = f"(100 - {sc})"
        terms.append(f"CASE WHEN n_{m} > 0 THEN {sc} * {w} ELSE 0 END")
        used.append(f"CASE WHEN n_{m} > 0 THEN {w} ELSE 0 END")
    return f""",
b AS (SELECT {bounds} FROM frame),
scores AS (
  SELECT company_id, round((0.05 * CASE WHEN coalesce(fcf, -1) > 0 THEN 100.0 ELSE 0.0 END + {' + '.join(terms)})
                           / (0.05 + {' + '.join(used)}), 2) AS score
  FROM frame, b)"""


WINSORIZED_SCORE_SQL = _FRAME + _score_sql() + "\nSELECT * FROM scores"

STOCK_SCREEN_SQL = _FRAME + _score_sql() + """
SELECT f.company_id, f.company_name, s.score FROM frame f LEFT JOIN scores s USING (company_id)
WHERE f.roe >= 15 AND (f.debt_to_equity <= 1 OR coalesce(lower(f.broad_sector) LIKE '%financ%', false))
  AND f.fcf >= 0 AND f.sales_cagr_5y >= 10"""

THRESHOLD_FLAGS_SQL = _FRAME + """,
hits AS (SELECT * FROM frame WHERE roe >= 15 AND (debt_to_equity <= 1 OR coalesce(lower(broad_sector) LIKE '%financ%', false))
  AND fcf >= 0 AND sales_cagr_5y >= 10),
long AS (
  SELECT company_id, 'roe_min' AS filter, roe AS value, roe >= 15 AS passed FROM hits
  UNION ALL SELECT company_id, 'de_max', debt_to_equity, debt_to_equity <= 1 FROM hits
  UNION ALL SELECT company_id, 'fcf_min', fcf, fcf >= 0 FROM hits
  UNION ALL SELECT company_id, 'revenue_cagr_5yr_min', sales_cagr_5y, sales_cagr_5y >= 10 FROM hits)
SELECT * FROM long WHERE value IS NOT NULL"""

_FIN = "coalesce(lower(broad_sector) LIKE '%financ%', false)"
_PRESETS_SQL = {
    "quality_compounder": f"roe >= 15 AND (debt_to_equity <= 1 OR {_FIN}) AND fcf >= 0 AND sales_cagr_5y >= 10",
    "value_pick": f"pe_ratio <= 25 AND pb_ratio <= 5 AND (debt_to_equity <= 2 OR {_FIN}) AND dividend_yield_pct >= 0.5",
    "growth_accelerator": f"net_profit_cagr_5y >= 20 AND sales_cagr_5y >= 15 AND (debt_to_equity <= 2 OR {_FIN})",
    "dividend_champion": "dividend_yield_pct >= 2 AND dividend_payout <= 80 AND fcf >= 0",
    "debt_free_blue_chip": f"(debt_to_equity <= 0.01 OR {_FIN}) AND roe >= 12 AND sales >= 5000",
    "turnaround_watch": "sales_cagr_3y >= 10 AND fcf >= 0 AND (prior_debt_to_equity IS NULL "
                        "OR coalesce(debt_to_equity < prior_debt_to_equity, false))",
}
SCREEN_BACKTEST_SQL = _FRAME.replace("WHERE m.year = '2024-03'", "WHERE m.year <> 'TTM'") + f""",
monthly AS (SELECT {ticker_sql('company_id')} AS company_id, date_trunc('month', price_date) AS month,
                   max_by(adjusted_close, (price_date, adjusted_close)) AS price
            FROM stock_prices WHERE adjusted_close > 0 AND NOT isnan(adjusted_close) GROUP BY 1, 2),
priced AS (
  SELECT f.*, f.year AS period, (s.price / b.price - 1) * 100 AS ret FROM frame f
  LEFT JOIN monthly b ON b.company_id = f.company_id AND b.month = CAST(f.year || '-01' AS DATE) + to_months(3)
  LEFT JOIN monthly s ON s.company_id = f.company_id AND s.month = CAST(f.year || '-01' AS DATE) + to_months(15)),
results AS (""" + "\nUNION ALL\n".join(f"""SELECT period, '{n}' AS preset, count(*) FILTER (WHERE {cond}) AS hits, count(ret) FILTER (WHERE {cond}) AS priced,
  avg(ret) FILTER (WHERE {cond}) AS mean_return, avg(ret) AS universe_return FROM priced GROUP BY 1""" for n, cond in _PRESETS_SQL.items()) + """)
SELECT * FROM results WHERE universe_return IS NOT NULL"""

SCREENER_PRESETS_SQL = _FRAME + ",\nhits AS (" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS preset, company_id FROM frame WHERE coalesce({cond}, false)"
    for n, cond in _PRESETS_SQL.items()) + "),\nnames AS (" + " UNION ALL ".join(
    f"SELECT '{n}' AS preset" for n in _PRESETS_SQL) + """),
counts AS (SELECT preset, count(*) AS hits FROM hits GROUP BY 1)
SELECT n.preset, h.company_id, coalesce(c.hits, 0) AS hits,
       CASE WHEN coalesce(c.hits, 0) BETWEEN 5 AND 50 THEN 'OK' ELSE 'WARN' END AS status
FROM names n LEFT JOIN hits h USING (preset) LEFT JOIN counts c USING (preset)"""

_PEER_METRICS = ["roe", "roce", "net_margin", "debt_to_equity", "fcf", "net_profit_cagr_5y", "sales_cagr_5y",
                 "eps_cagr_5y", "interest_coverage", "asset_turnover"]
_PM = _M + ",\n" + growth_cte() + """,
pm AS (SELECT m.*, g.* EXCLUDE (company_id, year), m.score AS quality_score FROM metrics m
       LEFT JOIN growth g USING (company_id, year) WHERE m.year = '2024-03'),
mem AS (SELECT g.peer_group_name, g.is_benchmark, pm.* FROM l_peer_groups g JOIN pm USING (company_id))"""


def _long(metrics) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT peer_group_name, company_id, is_benchmark, '{m}' AS metric, CAST({m} AS DOUBLE) AS value FROM mem"
        for m in metrics)


_PCT = _PM + ",\nlong AS (" + _long(_PEER_METRICS) + """),
k AS (SELECT *, CASE WHEN metric = 'debt_to_equity' THEN -value ELSE value END AS key FROM long),
r AS (SELECT *, count(value) OVER (PARTITION BY peer_group_name, metric) AS n,
             rank() OVER (PARTITION BY peer_group_name, metric ORDER BY key NULLS LAST)
             + (count(*) OVER (PARTITION BY peer_group_name, metric, key) - 1) / 2.0 AS avg_rank FROM k),
pct AS (SELECT company_id, peer_group_name, metric, '2024-03' AS year, value,
               CASE WHEN n <= 1 THEN 0.5 WHEN value IS NOT NULL THEN round((avg_rank - 1) / (n - 1), 4) END
                 AS percentile_rank, is_benchmark FROM r)"""

PEER_PERCENTILES_SQL = _PCT + "\nSELECT * EXCLUDE (is_benchmark) FROM pct"

PEER_COMPARISON_SQL = _PCT + """
SELECT peer_group_name, company_id, metric, value, percentile_rank, CAST(is_benchmark AS INTEGER) AS is_benchmark,
       CASE WHEN percentile_rank IS NULL THEN NULL WHEN percentile_rank >= 0.75 THEN 'Top'
            WHEN percentile_rank >= 0.25 THEN 'Middle' ELSE 'Bottom' END AS band FROM pct
UNION ALL
SELECT peer_group_name, 'MEDIAN', metric, quantile_cont(value, 0.5), NULL, NULL, NULL FROM pct GROUP BY 1, 3"""

PEER_PROFILE_SQL = _PM + ",\nlong AS (" + _long(["roe", "roce", "net_margin", "debt_to_equity", "fcf",
                                                  "net_profit_cagr_5y", "sales_cagr_5y", "quality_score"]) + """),
p AS (SELECT *, avg(value) OVER (PARTITION BY peer_group_name, metric) AS gm FROM long),
q AS (SELECT *, value / (1.5 * greatest(abs(value), coalesce(abs(gm), 1), 1)) AS rr FROM p)
SELECT peer_group_name, company_id, metric,
       CASE WHEN value IS NULL THEN 0.0
            ELSE least(greatest(CASE WHEN metric = 'debt_to_equity' THEN (1 - rr) * 100 ELSE rr * 100 END, 0), 100)
       END AS scaled FROM q"""

SCREENER_REPORT_SQL = f"""
SELECT p.preset, row_number() OVER (PARTITION BY p.preset ORDER BY s.score DESC, p.company_id) AS position, p.company_id,
       u.company_name, u.broad_sector, r.roe, r.roce, r.net_margin, r.debt_to_equity, r.interest_coverage, r.asset_turnover,
       k.fcf, g.sales_cagr_5y, g.net_profit_cagr_5y, g.eps_cagr_5y, k.cfo_quality, k.capex_intensity, u.pe_ratio, u.pb_ratio,
       u.dividend_yield_pct, l.dividend_payout, s.score
FROM ({SCREENER_PRESETS_SQL}) p JOIN ({SCREEN_UNIVERSE_SQL}) u USING (company_id)
JOIN ({WINSORIZED_SCORE_SQL}) s USING (company_id)
LEFT JOIN ({RATIO_CORE_SQL}) r ON r.company_id = p.company_id AND r.year = '{DEFAULT_PERIOD}'
LEFT JOIN ({CASH_FLOW_KPIS_SQL}) k ON k.company_id = p.company_id AND k.year = '{DEFAULT_PERIOD}'
LEFT JOIN ({GROWTH_PANEL_SQL}) g ON g.company_id = p.company_id AND g.year = '{DEFAULT_PERIOD}'
LEFT JOIN (WITH {company_load_ctes()} SELECT * FROM l_profit_loss) l ON l.company_id = p.company_id AND l.year = '{DEFAULT_PERIOD}'"""

COMPANY_OVERVIEW_SQL = f"""
WITH presets AS (SELECT company_id, list(preset ORDER BY preset) AS presets FROM ({SCREENER_PRESETS_SQL}) GROUP BY 1),
ranks AS (SELECT company_id, count(DISTINCT peer_group_name) AS peer_groups,
                 max(percentile_rank) FILTER (WHERE metric = 'roe') AS roe_percentile FROM ({PEER_PERCENTILES_SQL}) GROUP BY 1)
SELECT company_id, u.roe, u.debt_to_equity, s.score, coalesce(presets, []) AS presets,
       coalesce(peer_groups, 0) AS peer_groups, roe_percentile
FROM ({SCREEN_UNIVERSE_SQL}) u JOIN ({WINSORIZED_SCORE_SQL}) s USING (company_id)
LEFT JOIN presets USING (company_id) LEFT JOIN ranks USING (company_id)"""

SECTOR_PRICE_VOLUME_SQL = f"""
WITH {company_load_ctes()},
prices AS (SELECT {ticker_sql('company_id')} AS company_id, price_date, max(close_price) AS close_price, max(volume) AS volume
           FROM stock_prices WHERE close_price > 0 GROUP BY 1, 2)
SELECT trim(s.broad_sector) AS broad_sector, count(DISTINCT p.company_id) AS companies, count(*) AS observations,
       avg(close_price) AS avg_close, avg(volume) AS avg_volume
FROM prices p LEFT JOIN l_company_sectors s USING (company_id) GROUP BY 1"""
