"""Statement balances, payment reconciliation and receivables aging.

Window partitions stay small: each holds one account's statements, at most one per calendar day.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardmart.functions.dates import months_apart
from cardmart.functions.money import cents, from_cents, grand_total, is_credit, is_debit
from cardmart.functions.statement_names import filter_regular_statements
from cardmart.model import BILL_PAYMENT, TOTAL_TYPE, Star


def statement_balances(star: Star) -> DataFrame:
    """Compute the charges, refunds, payments and closing balance of each regular statement.

    The bill is charges plus refunds. A payment settles the previous bill, so it affects only the
    balance. A credit from an unknown merchant counts as a refund.
    """
    credit_merchant_id = F.when(is_credit(), F.col("merchant_id")).alias("merchant_id")
    subtotals = star.facts.groupBy("source_file", credit_merchant_id).agg(
        F.count("*").alias("n"),
        F.sum(F.when(is_debit(), cents()).otherwise(0)).alias("debits"),
        F.sum(F.when(is_credit(), cents()).otherwise(0)).alias("credits"),
    )
    payment_merchants = star.merchants.filter(F.col("merchant") == BILL_PAYMENT)
    is_payment = F.isnotnull("merchant")
    statements = (
        filter_regular_statements(
            subtotals.join(payment_merchants, "merchant_id", "left")
        )
        .groupBy("account", "due_date")
        .agg(
            F.sum("n").alias("n"),
            F.sum("debits").alias("charges"),
            F.sum(F.when(is_payment, 0).otherwise(F.col("credits"))).alias("refunds"),
            F.sum(F.when(is_payment, F.col("credits")).otherwise(0)).alias("payments"),
        )
        .withColumn("bill", F.col("charges") + F.col("refunds"))
        .withColumn(
            "balance", F.sum(F.col("bill") + F.col("payments")).over(_account_window())
        )
    )
    amount_cols = ("charges", "refunds", "payments", "bill", "balance")
    return statements.withColumns({name: from_cents(name) for name in amount_cols})


def payment_reconciliation(balances: DataFrame) -> DataFrame:
    """Reconcile each ``statement_balances`` bill with the payment on the account's next statement.

    ``status`` is ``open``, ``nothing_due``, ``unpaid``, ``partial``, ``full`` or ``overpaid``.
    Earlier shortfalls are not carried forward.
    """
    bill, paid = F.col("bill"), F.col("paid")
    status = (
        F.when(paid.isNull(), "open")
        .when(bill <= 0, "nothing_due")
        .when(paid == 0, "unpaid")
        .when(paid < bill, "partial")
        .when(paid == bill, "full")
        .otherwise("overpaid")
    )
    next_payment = -F.lead("payments").over(_account_window())
    return balances.select(
        "account", "due_date", "bill", next_payment.alias("paid")
    ).withColumns({"shortfall": (bill - paid).cast(TOTAL_TYPE), "status": status})


def receivables_aging(balances: DataFrame) -> DataFrame:
    """Bucket each account's outstanding balance by months since billing, as of its last statement.

    Credits settle the oldest charges first (FIFO), so the balance consists of the newest charges.
    """
    desc_window = Window.partitionBy("account").orderBy(F.desc("due_date"))
    later_charges = F.sum("charges").over(desc_window) - F.col("charges")
    outstanding = F.least(
        "charges", F.first("balance").over(desc_window) - later_charges
    )
    age = months_apart("as_of", "due_date")
    buckets = {
        "current": age == 0,
        "one_month": age == 1,
        "two_months": age == 2,
        "older": age > 2,
    }
    return (
        balances.withColumns(
            {"open": outstanding, "as_of": F.first("due_date").over(desc_window)}
        )
        .filter(F.col("open") > 0)
        .groupBy("account", "as_of")
        .agg(
            grand_total("open").alias("owed"),
            *(
                grand_total(F.when(buckets[name], F.col("open"))).alias(name)
                for name in buckets
            ),
        )
    )


def _account_window() -> WindowSpec:
    return Window.partitionBy("account").orderBy("due_date")
