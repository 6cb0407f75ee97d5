"""Jobs over the return panel: coverage, moments, covariance, correlation and the panel export."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketfold.operators import panel as M
from marketfold.plans import common
from marketfold.session import materialize, new_run_dir
from marketfold.sources.matrix_files import write_matrix
from marketfold.sources.tables import Tables


@dataclass
class Panel:
    returns: DataFrame
    dates: DataFrame
    panel: DataFrame
    assets: DataFrame


def build_panel(t: Tables) -> Panel:
    """Returns, panel dates, the panel and its assets. The date and asset lists are small but each
    costs a pass over the returns; they are written once so that the size checks, scalar counts and
    joins that read them later do not repeat those passes."""
    rets = common.returns(t)
    dates = materialize(M.panel_dates(rets), "panel_dates")
    panel = M.panel_returns(rets, dates)
    return Panel(rets, dates, panel, materialize(M.panel_assets(panel, dates), "panel_assets"))


def panel_dates(spark: SparkSession, base: str) -> DataFrame:
    return build_panel(Tables(spark, base)).dates


def panel_assets(spark: SparkSession, base: str) -> DataFrame:
    return build_panel(Tables(spark, base)).assets


def mean_returns(spark: SparkSession, base: str) -> DataFrame:
    p = build_panel(Tables(spark, base))
    return M.mean_returns(p.panel, p.dates, p.assets)


def covariance_filled(spark: SparkSession, base: str) -> DataFrame:
    p = build_panel(Tables(spark, base))
    return M.covariance_filled(p.panel, p.dates, p.assets)


def covariance_pairwise(spark: SparkSession, base: str) -> DataFrame:
    p = build_panel(Tables(spark, base))
    return M.covariance_pairwise(p.panel)


def correlation_run(spark: SparkSession, base: str) -> DataFrame:
    """Pairwise correlation over panel dates for every pair of instruments with a return; also written
    as a wide CSV matrix whose first column labels the row."""
    p = build_panel(Tables(spark, base))
    corr = materialize(M.correlation(p.panel, p.returns.select("name")))
    write_matrix(corr, new_run_dir(spark, "correlation") + "/correlation_matrix.csv", "name_a", "name_b", "corr")
    return corr


def returns_pivot_export(spark: SparkSession, base: str) -> DataFrame:
    """The return panel as a wide date x instrument table with sorted axes, written as CSV."""
    p = build_panel(Tables(spark, base))
    panel = materialize(p.panel)
    write_matrix(panel, new_run_dir(spark, "returns_pivot") + "/returns_pivot.csv", "date", "name", "daily_return")
    return M.returns_pivot(panel)


def equal_weight_benchmark(spark: SparkSession, base: str) -> DataFrame:
    return M.equal_weight_benchmark(build_panel(Tables(spark, base)).panel)
