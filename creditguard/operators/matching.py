"""Items that belong together: invoices and the credit notes that cancel them, and invoices
that may have been issued twice.

The ledgers deliver some items more than once; here every item number counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditguard.operators.running import with_running_totals


def distinct_items(items: DataFrame, columns: list[str]) -> DataFrame:
    """``item_id`` and ``columns`` of every item, once each."""
    return items.groupBy("item_id").agg(*[F.first(c).alias(c) for c in columns])


def with_clearing_partner(items: DataFrame) -> DataFrame:
    """Every item once (``item_id``, ``customer_id``, ``due_date``, ``amount``) with ``partner_id``: the
    credit note that cancels an invoice exactly, or the invoice that a credit note cancels; null
    for items that stay open.

    Among a debtor's invoices and credit notes of one absolute amount, the first invoice by due
    date and item number meets the first credit note, and so on. Only amounts that occur with both
    signs are put in order, and a group of them may be spread over many tasks.
    """
    size = F.abs("amount").alias("size")
    once = distinct_items(items, ["customer_id", "due_date", "amount"]).select("*", size)
    both = once.groupBy("customer_id", "size").agg(
        F.max(F.col("amount") > 0).alias("invoiced"), F.max(F.col("amount") < 0).alias("credited"))
    matched = once.join(both.where("invoiced and credited"), ["customer_id", "size"], "left_semi")
    ranked = with_running_totals(
        matched.withColumn("is_credit", F.col("amount") < 0), ["customer_id", "size", "is_credit"],
        [F.col("due_date"), F.col("item_id")], {"place": F.lit(1)})
    invoices, notes = (ranked.where(condition).select("customer_id", "size", "place", F.col("item_id").alias(name))
                       for condition, name in (("not is_credit", "invoice_id"), ("is_credit", "credit_note_id")))
    pairs = invoices.join(notes, ["customer_id", "size", "place"])
    partners = pairs.select(F.inline(F.array(
        F.struct(F.col("invoice_id").alias("item_id"), F.col("credit_note_id").alias("partner_id")),
        F.struct(F.col("credit_note_id").alias("item_id"), F.col("invoice_id").alias("partner_id")))))
    return once.join(partners, "item_id", "left").select("item_id", "customer_id", "due_date", "amount", "partner_id")


def cleared_pairs(partnered: DataFrame) -> DataFrame:
    """The pairs among items with their partners, one row each."""
    return partnered.where("amount > 0 and partner_id is not null").select(
        "customer_id", F.col("item_id").alias("invoice_id"), F.col("partner_id").alias("credit_note_id"), "amount")


def items_left_open(partnered: DataFrame) -> DataFrame:
    """The items that have no partner."""
    return partnered.where("partner_id is null").drop("partner_id")


def possible_double_invoices(items: DataFrame, max_days: int = 3) -> DataFrame:
    """Pairs of invoices of one debtor with the same amount, invoiced at most ``max_days`` apart.

    Each invoice looks for partners on its own day and on each of the days after it, so every pair
    is found once, by its earlier invoice. The join is on debtor, amount and day, which spreads
    the invoices of a large debtor, and amounts that a debtor has only once are left out first.
    """
    invoices = distinct_items(items.where((F.col("amount") > 0) & F.col("invoice_date").isNotNull()),
                              ["customer_id", "amount", "invoice_date"])
    repeated = invoices.groupBy("customer_id", "amount").count().where("count > 1")
    invoices = invoices.join(repeated, ["customer_id", "amount"], "left_semi")
    earlier = invoices.select(
        "customer_id", "amount", F.col("item_id").alias("early_id"),
        F.explode(F.sequence(F.lit(0), F.lit(max_days))).alias("days_apart"), F.col("invoice_date").alias("early_date"))
    earlier = earlier.withColumn("invoice_date", F.date_add("early_date", F.col("days_apart"))).drop("early_date")
    pairs = earlier.join(invoices, ["customer_id", "amount", "invoice_date"]).where("days_apart > 0 or early_id < item_id")
    return pairs.select(
        F.least("early_id", "item_id").alias("first_item_id"), F.greatest("early_id", "item_id").alias("second_item_id"),
        "customer_id", "amount", F.col("days_apart").cast("int").alias("days_apart"))
