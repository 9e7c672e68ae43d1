"""Constraint checks that persist their findings and return a result that can fail a load.

result = run_check(warehouse, foreign_keys(extracts))
result.enforce()
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    datediff,
    explode,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    to_json,
    when,
)

from starloom.errors import ConstraintError
from starloom.functions.money import gross_amount, to_money
from starloom.functions.rules import any_of, build_null_checks, verdict
from starloom.functions.text import split_name
from starloom.model.source import SOURCE_TABLES
from starloom.model.star import DIM_CUSTOMER, DIM_STORE
from starloom.model.table import GROSS, Table, text
from starloom.operators.constraints import find_missing_parents, stored_length
from starloom.operators.history import get_latest_rows
from starloom.operators.joins import lookup
from starloom.sources.extracts import Extracts
from starloom.sources.rows import union_with_table_name, union_all
from starloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Source columns that must be non-null for a row to be loaded into the star schema.
REQUIRED_COLUMNS = {
    "store_orders": ("customer_id", "employee_id", "store_id", "order_date"),
    "order_details": ("quantity", "discount"),
    "inventory_transactions": ("store_id", "product_id", "transaction_date"),
    "products": ("category_id",),
    "web_orders": ("customer_id", "order_date"),
    "web_order_items": ("order_id", "product_id", "quantity", "unit_price"),
    "web_customers": ("name",),
}


@dataclass(frozen=True)
class Check:
    """A check's findings, with a function that maps persisted findings to the violating rows."""

    name: str
    findings: DataFrame
    violating_rows: Callable[[DataFrame], DataFrame]

    @property
    def violations_table(self) -> Table:
        """The table that stores each violating row as JSON, with its source and failed rules."""
        return Table(
            f"{self.name}_violations",
            (text("table_name"), text("rule"), text("record")),
        )


@dataclass(frozen=True)
class Verdict:
    check: str
    violations: int
    findings: DataFrame

    @property
    def passed(self) -> bool:
        return self.violations == 0

    def enforce(self) -> None:
        """Raise ConstraintError unless the check passed."""
        if not self.passed:
            raise ConstraintError(
                f"check {self.check} found {self.violations} violations"
            )


def run_check(warehouse: Warehouse, check: Check) -> Verdict:
    """Run a check on the current data, overwriting its findings and violations tables."""
    findings_table = Table.like(f"{check.name}_findings", check.findings.schema)
    with warehouse.transaction() as transaction:
        transaction.overwrite(findings_table, check.findings)
        findings = transaction.read(findings_table)
        violation_count = transaction.overwrite(
            check.violations_table, check.violating_rows(findings)
        )
    if violation_count:
        log.warning("check %s failed with %d violations", check.name, violation_count)
    return Verdict(check.name, violation_count, findings)


def not_null(
    extracts: Extracts, columns: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS
) -> Check:
    """Count nulls in each listed column in one pass per table. Passing columns are reported too."""

    def count_nulls(table_name: str) -> DataFrame:
        null_counts = [
            count_if(isnull(column)).alias(column) for column in columns[table_name]
        ]
        totals = extracts[table_name].agg(count("*").alias("total_rows"), *null_counts)
        return totals.unpivot(
            "total_rows", list(columns[table_name]), "column_name", "null_rows"
        ).select(
            "column_name",
            "total_rows",
            "null_rows",
            (F.col("null_rows") == 0).alias("passed"),
        )

    def find_violations(table_name: str, _: DataFrame) -> DataFrame:
        return _filter_violations(
            extracts[table_name], build_null_checks(columns[table_name])
        )

    return _build_multi_table_check("not_null", columns, count_nulls, find_violations)


def primary_key(
    extracts: Extracts,
    tables: Sequence[str] = ("order_details", "web_order_items"),
    key: Sequence[str] = ("order_id", "product_id"),
) -> Check:
    """Check for keys that contain a null ('null_key'), or are duplicated across identical rows
    ('repeat') or differing rows ('conflict')."""
    has_null = any_of(isnull(column) for column in key)
    problem = when(has_null, "null_key").when(F.col("distinct_rows") == 1, "repeat")

    def find_invalid_keys(table_name: str) -> DataFrame:
        row_counts = (
            extracts[table_name].groupBy(SOURCE_TABLES[table_name].columns).count()
        )
        return (
            row_counts.groupBy(*key)
            .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
            .filter(has_null | (F.col("row_count") > 1))
            .withColumn("problem", problem.otherwise("conflict"))
        )

    def find_violations(table_name: str, findings: DataFrame) -> DataFrame:
        invalid_keys = findings.select(*key, F.col("problem").alias("rule"))
        return lookup(
            extracts[table_name], invalid_keys, key, "inner", nulls_match=True
        )

    return _build_multi_table_check(
        "primary_key", tables, find_invalid_keys, find_violations
    )


def unique(
    extracts: Extracts,
    tables: Sequence[str] = ("customers", "web_customers"),
    column: str = "email",
    entity: str = "customer_id",
) -> Check:
    """Check that `column` is unique across the latest row of each entity, ignoring nulls."""

    def find_duplicate_values(table_name: str) -> DataFrame:
        return (
            get_latest_rows(extracts[table_name], entity)
            .filter(isnotnull(column))
            .groupBy(column)
            .agg(
                count("*").alias("holders"),
                F.min(entity).alias(f"first_{entity}"),
                F.max(entity).alias(f"last_{entity}"),
            )
            .filter("holders > 1")
        )

    def find_violations(table_name: str, findings: DataFrame) -> DataFrame:
        duplicate_values = findings.select(column, lit(column).alias("rule"))
        return lookup(
            get_latest_rows(extracts[table_name], entity),
            duplicate_values,
            column,
            "inner",
        )

    return _build_multi_table_check(
        f"unique_{column}", tables, find_duplicate_values, find_violations
    )


def foreign_keys(extracts: Extracts) -> Check:
    """Check declared foreign keys for IDs found in no parent extract. Skips self-references."""
    references = {
        table_name: parent_tables
        for table_name, table in SOURCE_TABLES.items()
        if (
            parent_tables := {
                col: parent
                for col, parent in table.parents.items()
                if parent != table_name
            }
        )
    }

    def find_missing_ids(table_name: str) -> DataFrame:
        parents = {
            column: extracts[parent]
            for column, parent in references[table_name].items()
        }
        return find_missing_parents(extracts[table_name], parents)

    def find_violations(table_name: str, findings: DataFrame) -> DataFrame:
        df = extracts[table_name]
        for column in references[table_name]:
            missing_ids = findings.filter(F.col("column_name") == column)
            flagged = missing_ids.select("missing_id", lit(True).alias(f"_no_{column}"))
            df = lookup(df, flagged, {column: "missing_id"})
        rules = {
            column: isnotnull(f"_no_{column}") for column in references[table_name]
        }
        return _filter_violations(df, rules)

    return _build_multi_table_check(
        "foreign_key", references, find_missing_ids, find_violations
    )


def supervisors(extracts: Extracts) -> Check:
    """Check for employee rows whose supervisor arrives later ('late') or never ('missing')."""
    employees = extracts["employees"]
    first_seen = F.col("supervisor_first_seen")
    first_extract_dates = employees.groupBy("employee_id").agg(
        F.min("extract_date").alias("supervisor_first_seen")
    )
    violations = (
        lookup(
            employees.filter(isnotnull("reports_to")),
            first_extract_dates,
            {"reports_to": "employee_id"},
        )
        .filter(first_seen.isNull() | (first_seen > F.col("extract_date")))
        .withColumn("rule", when(first_seen.isNull(), "missing").otherwise("late"))
    )
    findings = violations.select(
        "employee_id",
        "extract_date",
        "reports_to",
        first_seen,
        F.col("rule").alias("problem"),
    )
    return Check(
        "supervisor", findings, lambda _: _to_violation_records("employees", violations)
    )


def type_bounds(extracts: Extracts) -> Check:
    """Check for strings and line totals that overflow their column types in the star schema."""

    def length_if_too_long(table: Table, column: str, value: Column) -> Column:
        length = stored_length(value)
        return when(length > table.field(column).max_length, length)

    overflow = {"gross_amount": when(to_money(gross_amount()).isNull(), gross_amount())}
    # For each table and rule: the measured size if out of bounds, otherwise null.
    measures = {
        "customers": {
            "address": length_if_too_long(DIM_CUSTOMER, "address", F.col("address"))
        },
        "stores": {
            "address": length_if_too_long(DIM_STORE, "address", F.col("address"))
        },
        "web_customers": {
            column: length_if_too_long(DIM_CUSTOMER, column, name_part)
            for column, name_part in split_name("name").items()
        },
        "order_details": overflow,
        "web_order_items": overflow,
    }

    def find_out_of_bounds(table_name: str) -> DataFrame:
        rule_structs = [
            struct(lit(rule).alias("rule"), size.cast(GROSS).alias("measured"))
            for rule, size in measures[table_name].items()
        ]
        violations = extracts[table_name].filter(
            any_of(size.isNotNull() for size in measures[table_name].values())
        )
        return violations.select("*", inline(array(*rule_structs))).filter(
            isnotnull("measured")
        )

    def get_findings(table_name: str) -> DataFrame:
        row_id = F.col(SOURCE_TABLES[table_name].columns[0]).alias("row_id")
        return find_out_of_bounds(table_name).select(
            "rule", row_id, "extract_date", "measured"
        )

    return _build_multi_table_check(
        "type_bounds",
        measures,
        get_findings,
        lambda table_name, _: find_out_of_bounds(table_name),
    )


def scd2_history(versions: DataFrame, entity: str) -> Check:
    """Check an SCD Type 2 dimension for inverted intervals, overlaps, gaps, and entities without
    exactly one current row."""
    next_start = lead("effective_date").over(
        Window.partitionBy(entity).orderBy("version")
    )
    days_to_next = F.col("days_to_next")
    interval_checks = array(
        when(F.col("expiry_date") < F.col("effective_date"), "inverted"),
        when(days_to_next < 1, "overlap").when(days_to_next > 1, "gap"),
    )
    interval_findings = versions.withColumn(
        "days_to_next", datediff(next_start, "expiry_date")
    ).select(entity, "version", explode(interval_checks).alias("violation"))
    current_count = count_if("is_current")
    current_row_findings = versions.groupBy(entity).agg(
        when(current_count == 0, "no_current")
        .when(current_count > 1, "many_current")
        .alias("violation")
    )
    findings = interval_findings.unionByName(
        current_row_findings, allowMissingColumns=True
    )

    def format_violations(stored_findings: DataFrame) -> DataFrame:
        record = to_json(struct(entity, "version"))
        return stored_findings.select(
            F.col("violation").alias("rule"), record.alias("record")
        )

    return Check(
        f"history_by_{entity}",
        findings.filter(isnotnull("violation")),
        format_violations,
    )


SOURCE_CHECKS = {
    check.__name__: check
    for check in (not_null, primary_key, unique, foreign_keys, supervisors, type_bounds)
}


def _build_multi_table_check(
    name: str,
    tables: Sequence[str] | Mapping[str, object],
    get_findings: Callable[[str], DataFrame],
    find_violations: Callable[[str, DataFrame], DataFrame],
) -> Check:
    """Combine per-table checks. `find_violations` returns source rows with a `rule` column."""

    def union_violations(findings: DataFrame) -> DataFrame:
        return union_all(
            _to_violation_records(
                table,
                find_violations(table, findings.filter(F.col("table_name") == table)),
            )
            for table in tables
        )

    return Check(
        name,
        union_with_table_name({table: get_findings(table) for table in tables}),
        union_violations,
    )


def _filter_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    return df.filter(any_of(rules.values())).withColumn(
        "rule", verdict(rules)["reasons"]
    )


def _to_violation_records(table_name: str, df: DataFrame) -> DataFrame:
    json_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    record = to_json(struct(*SOURCE_TABLES[table_name].columns), json_options)
    return df.select(
        lit(table_name).alias("table_name"), "rule", record.alias("record")
    )
