"""Employee hierarchy and team sales reports. Both expect one row per employee."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from starloom.functions.money import gross_amount
from starloom.operators.joins import lookup
from starloom.operators.sales import deduplicate_lines
from starloom.operators.trees import find_roots, subtree_totals
from starloom.sources.scratch import ScratchSpace

TEAM_GROSS = "decimal(38,2)"


def reporting_chains(employees: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each employee's top manager, depth and direct report count.

    Broken chains and cycles are flagged in `chain_status`.
    """
    edges = _to_parent_edges(employees)
    report_counts = (
        edges.filter("parent <> node")
        .groupBy("parent")
        .agg(count("*").alias("direct_reports"))
    )
    return lookup(
        find_roots(edges, scratch), report_counts, {"node": "parent"}
    ).selectExpr(
        "node AS employee_id",
        "status AS chain_status",
        "top AS top_id",
        "depth",
        "coalesce(direct_reports, 0) AS direct_reports",
    )


def team_sales(
    employees: DataFrame,
    orders: DataFrame,
    order_details: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute gross sales for each employee and for their subtree, including the employee."""
    lines = deduplicate_lines(order_details, "unit_price", "quantity")
    employee_gross = (
        lookup(lines, orders.select("order_id", "employee_id"), "order_id", "inner")
        .groupBy("employee_id")
        .agg(F.sum(gross_amount()).alias("amount"))
    )
    nodes = lookup(
        _to_parent_edges(employees), employee_gross, {"node": "employee_id"}
    ).withColumn("amount", coalesce("amount", lit(0)).cast(TEAM_GROSS))
    return subtree_totals(nodes, scratch).selectExpr(
        "node AS employee_id",
        "amount AS own_gross",
        "size AS team_size",
        "total AS team_gross",
    )


def _to_parent_edges(employees: DataFrame) -> DataFrame:
    return employees.selectExpr("employee_id AS node", "reports_to AS parent")
