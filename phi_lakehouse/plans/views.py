"""Publishing the analyst and finance views, and role projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phi_lakehouse.operators import views as V
from phi_lakehouse.plans.context import JobContext
from phi_lakehouse.plans.deidentify import SILVER_TABLE, current_silver, silver_frame, silver_without_erased


def create_views(ctx: JobContext) -> tuple[str, str]:
    """Creates or replaces both views over the registered silver table."""
    table = ctx.lakehouse.table(SILVER_TABLE)
    demo = ctx.lakehouse.table(V.DEMOGRAPHICS_VIEW)
    fin = ctx.lakehouse.table(V.FINANCIALS_VIEW)
    V.create_view(ctx.spark, demo, table, V.DEMOGRAPHIC_COLUMNS)
    V.create_view(ctx.spark, fin, table, V.FINANCIAL_COLUMNS)
    return demo, fin


def _view(ctx: JobContext, columns: tuple[str, ...]) -> DataFrame:
    """The view's columns of today's silver; both views are made anew over the published table.

    After an erasure the views show what it left, and the rows returned are not published.
    """
    silver = current_silver(ctx)
    create_views(ctx)
    return V.project(silver, columns)


def demographics_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Analyst view: id and the six demographic columns of silver patients."""
    return _view(JobContext.open(spark, source_dir), V.DEMOGRAPHIC_COLUMNS)


def financials_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finance view: id, income and the two healthcare money columns."""
    return _view(JobContext.open(spark, source_dir), V.FINANCIAL_COLUMNS)


def reidentification_risk(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Combinations of demographic columns that fewer than ``k`` patients share.

    A release of the analyst view without their rows is published as ``patient_demographics``: in
    it, every patient shares all columns with at least ``k - 1`` others.
    """
    ctx = JobContext.open(spark, source_dir)
    view = V.project(silver_frame(ctx), V.DEMOGRAPHIC_COLUMNS)
    shared = [c for c in V.DEMOGRAPHIC_COLUMNS if c != "id"]
    risky = ctx.publish(V.rare_groups(view, shared, k), "logs", "reidentification_risk")
    # Erased subjects are not released, so groups are judged as they are without them.
    left = V.project(silver_without_erased(ctx), V.DEMOGRAPHIC_COLUMNS)
    ctx.publish(V.without_groups(left, V.rare_groups(left, shared, k), shared), "exports", "patient_demographics")
    return risky


def project_for_role(spark: SparkSession, source_dir: str, role: str = "finance") -> DataFrame:
    """Silver columns granted to ``role`` in the role grants table, in grant order."""
    ctx = JobContext.open(spark, source_dir)
    return V.project_for_role(silver_frame(ctx), ctx.read("role_grants"), role)
