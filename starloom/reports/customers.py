"""Monthly customer counts, cohort retention and identity resolution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    lag,
    last_day,
    lead,
    lit,
    sequence,
    struct,
    trim,
    when,
)

from starloom.functions.dates import (
    ORDER_CALENDAR,
    Period,
    month_index,
    month_start,
    year_month,
)
from starloom.functions.text import ascii_lower
from starloom.model.star import CUSTOMER, WEB_CUSTOMER
from starloom.model.table import MONEY_TOTAL
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup
from starloom.operators.keys import assign_keys
from starloom.sources.scratch import ScratchSpace

ACCOUNT_KEY = ("origin", "customer_id")


def customer_base(
    customer_rows: DataFrame, period: Period = ORDER_CALENDAR
) -> DataFrame:
    """Count total, new and relocated customers per country at each month end.

    Customers are pre-aggregated by country and validity interval before the intervals are exploded
    into months, which avoids generating one row per customer per month.
    """
    first_month = month_index(lit(period.first))
    last_month = month_index(lit(period.last))
    month, country = col("month"), col("country")
    customer_window = Window.partitionBy("customer_id").orderBy("extract_date")
    is_new = lag(month).over(customer_window).isNull()
    interval_counts = (
        customer_rows.withColumn(
            "month", greatest(month_index("extract_date"), first_month - 1)
        )
        .filter(month <= last_month)
        .withColumn(
            "through", coalesce(lead(month).over(customer_window) - 1, last_month)
        )
        .filter(month <= col("through"))
        .withColumn("is_new", is_new)
        .withColumn(
            "moved", ~is_new & ~country.eqNullSafe(lag(country).over(customer_window))
        )
        .groupBy(country, month.alias("since"), "through", "is_new", "moved")
        .count()
    )

    def count_additions(flag_column: str) -> Column:
        return F.sum(
            when(col(flag_column) & (month == col("since")), col("count")).otherwise(0)
        )

    return (
        interval_counts.withColumn("month", explode(sequence("since", "through")))
        .filter(month >= first_month)
        .groupBy(last_day(month_start(month)).alias("month_end"), country)
        .agg(
            F.sum("count").alias("customers"),
            count_additions("is_new").alias("new_customers"),
            count_additions("moved").alias("moved_in"),
        )
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and sales for customer cohorts defined by first purchase month."""
    month, cohort = col("month"), col("cohort")
    cohort_size = first("active_customers").over(
        Window.partitionBy(cohort).orderBy(month)
    )
    return (
        sales.filter(isnotnull("customer_id"))
        .groupBy("customer_id", month_index("transaction_time").alias("month"))
        .agg(F.sum("sales_amount").alias("spent"))
        .withColumn("cohort", F.min(month).over(Window.partitionBy("customer_id")))
        .groupBy(cohort, month)
        .agg(count("*").alias("active_customers"), F.sum("spent").alias("spent"))
        .select(
            year_month(month_start(cohort)).alias("cohort_month"),
            (month - cohort).alias("months_since"),
            cohort_size.alias("cohort_size"),
            "active_customers",
            col("spent").cast(MONEY_TOTAL).alias("total_sales"),
            (col("active_customers") / cohort_size).alias("retention"),
        )
    )


def identity_groups(
    retail_rows: DataFrame, web_rows: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Group accounts that are transitively linked by a shared email or phone in any extract.

    Each group is identified by its lowest account key: retail before web, then the smallest ID.
    """
    contacts = retail_rows.select(
        lit(CUSTOMER.origin).alias("origin"), "customer_id", "email", "phone"
    ).unionByName(
        web_rows.select(
            lit(WEB_CUSTOMER.origin).alias("origin"), "customer_id", "email"
        ),
        allowMissingColumns=True,
    )
    accounts = assign_keys(
        contacts.select(*ACCOUNT_KEY).distinct(), "node", ACCOUNT_KEY, scratch
    ).rows
    components = connected_components(_build_contact_edges(contacts, accounts), scratch)
    members = scratch.save(
        lookup(accounts, components, "node").select(
            *ACCOUNT_KEY, coalesce("component", "node").alias("component")
        )
    )
    groups = members.groupBy("component").agg(
        F.min(struct(*ACCOUNT_KEY)).alias("first"), count("*").alias("group_size")
    )
    return lookup(members, groups, "component").select(
        *ACCOUNT_KEY,
        *(col("first")[name].alias(f"group_{name}") for name in ACCOUNT_KEY),
        "group_size",
    )


def _build_contact_edges(contacts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Link accounts sharing an email or phone to their lowest node ID: n edges for n accounts."""
    normalised = contacts.withColumns(
        {"email": ascii_lower(trim("email")), "phone": trim("phone")}
    )
    unpivoted = normalised.unpivot(
        list(ACCOUNT_KEY), ["email", "phone"], "kind", "value"
    ).filter("value <> ''")
    node_contacts = (
        lookup(unpivoted, accounts, ACCOUNT_KEY, "inner")
        .select("kind", "value", "node")
        .distinct()
    )
    shared_contacts = (
        node_contacts.groupBy("kind", "value")
        .agg(F.min("node").alias("first_holder"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = lookup(node_contacts, shared_contacts, ["kind", "value"], "inner")
    return edges.selectExpr("node AS a", "first_holder AS b")
