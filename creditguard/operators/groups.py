"""Debtors that trade under one company name with several debtor numbers.

A company that is blocked under one number can still order under another. Debtors are
linked by the names on their items, and all that are connected over any number of names
form a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditguard.operators.components import components
from creditguard.operators.portfolio import normalise_name


def name_links(items: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between debtors with a normalised name in common: each debtor with the
    smallest one of that name, so a name that very many share gives one link per debtor."""
    pairs = items.where(F.col("customer_name").isNotNull()).select("customer_id", "customer_name").distinct()
    named = pairs.select("customer_id", normalise_name(F.col("customer_name")).alias("name")).where(
        F.col("name") != "").distinct()
    first = named.groupBy("name").agg(F.min("customer_id").alias("first"))
    return (named.join(first, "name").where("customer_id > first")
            .select(F.col("customer_id").alias("a"), F.col("first").alias("b")))


def debtor_groups(items: DataFrame, report_rows: DataFrame) -> DataFrame:
    """Every debtor that shares a name with another, directly or over others, with its group (the
    smallest debtor number in it) and how many of the group are blocked and what they owe.

    Names are compared without case and surplus white space; null and blank names link nothing.
    """
    others = components(name_links(items))
    members = others.union(others.select("component", "component").distinct()).toDF("KdNr", "group_id")
    rated = members.join(report_rows.select("KdNr", "Blocked", "Total_Open"), "KdNr")
    groups = rated.groupBy("group_id").agg(
        F.count("*").alias("group_debtors"), F.count_if(F.col("Blocked") == 1).alias("group_blocked"),
        F.sum("Total_Open").cast("decimal(38,2)").alias("group_open"))
    return rated.join(groups, "group_id").select(
        "KdNr", "group_id", "Blocked", "group_debtors", "group_blocked", "group_open")
