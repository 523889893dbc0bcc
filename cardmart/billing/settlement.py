"""FIFO credit allocation and refund matching.

Both use running totals instead of iterating over a queue. This distributes an account or card
of any size across many tasks and pairs each debit only with its matching credits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.functions.money import cents, from_cents, is_credit, is_debit
from cardmart.functions.rows import struct_array
from cardmart.functions.statement_names import filter_regular_statements
from cardmart.model import AMOUNT_TYPE, BILL_PAYMENT, Star
from cardmart.operators.joins import lookup_join, union_by_name
from cardmart.operators.running import running_max, running_sum, with_running_measures


def allocate_credits(facts: DataFrame) -> DataFrame:
    """Allocate each account's credits to its debits in FIFO order, by due date and then id.

    Returns one row per allocated debit-credit pair, with the ``days`` between their due dates.
    Unpaid amounts have a null credit id, and unapplied credit amounts have a null debit id.

    Separate running totals of debits and credits map each transaction to an interval in cents.
    The allocated amount is the overlap of a debit interval and a credit interval, and every
    overlap begins at the start of one of the two.
    """
    txns = filter_regular_statements(facts.filter(F.col("amount_brl") != 0)).select(
        "account",
        is_debit().alias("is_debit"),
        "due_date",
        "txn_id",
        F.abs(cents()).alias("size"),
    )
    intervals = with_running_measures(
        txns, ["account", "is_debit"], ["due_date", "txn_id"], end=running_sum("size")
    ).withColumn("start", F.col("end") - F.col("size"))

    interval = F.struct("start", "end", "txn_id", "due_date")
    overlaps = with_running_measures(
        union_by_name([intervals.drop("size"), _sentinel_intervals(txns)]),
        ["account"],
        ["start", "is_debit"],
        debit=running_max(F.when(F.col("is_debit"), interval)),
        credit=running_max(F.when(~F.col("is_debit"), interval)),
    )
    allocated = F.least("debit.end", "credit.end") - F.col("start")
    return overlaps.filter(
        F.isnotnull("debit") & F.isnotnull("credit") & (allocated > 0)
    ).select(
        "account",
        F.col("debit.txn_id").alias("debit_txn_id"),
        F.col("credit.txn_id").alias("credit_txn_id"),
        from_cents(allocated).cast(AMOUNT_TYPE).alias("amount"),
        F.datediff("credit.due_date", "debit.due_date").alias("days"),
    )


def match_refunds(star: Star) -> DataFrame:
    """Match each refund to the earliest eligible purchase that is still unmatched.

    An eligible debit has the same card, merchant and absolute amount, and is dated no later than
    the refund. Refunds are matched in date and id order. Unmatched refunds, such as partial ones,
    get nulls. Bill payments are excluded.

    For each match key, the running maximum of refund count minus debit count, floored at zero, is
    the number of unmatched refunds so far. The remaining refunds match debits in FIFO order.
    """
    match_key = ["card_id", "merchant_id", "size"]
    txns = star.facts.join(star.dates, "date_id").withColumn("size", F.abs(cents()))
    merchants = star.merchants.filter(F.col("merchant") != BILL_PAYMENT)
    refund_keys = (
        txns.filter(is_credit())
        .join(merchants, "merchant_id")
        .select(match_key)
        .distinct()
    )
    numbered_txns = with_running_measures(
        lookup_join(txns, refund_keys, match_key, "left_semi").select(
            *match_key,
            "purchase_date",
            is_credit().alias("is_refund"),
            "txn_id",
            "amount_brl",
        ),
        match_key,
        ["purchase_date", "is_refund", "txn_id"],
        debit_no=running_sum(is_debit().cast("int")),
        refund_no=running_sum(is_credit().cast("int")),
    )

    refund_no = F.col("refund_no")
    excess = F.struct(
        (refund_no - F.col("debit_no")).alias("n"), (-refund_no).alias("earliness")
    )
    refunds = numbered_txns.filter("is_refund")
    refunds = with_running_measures(
        refunds, match_key, [refund_no], peak=running_max(excess)
    )
    n_unmatched = F.greatest("peak.n", F.lit(0))
    is_unmatched = (n_unmatched > 0) & (F.col("peak.earliness") == -refund_no)
    assignments = refunds.withColumn(
        "debit_no", F.when(~is_unmatched, refund_no - n_unmatched)
    )

    debits = numbered_txns.filter(~F.col("is_refund")).select(
        *match_key,
        "debit_no",
        F.col("txn_id").alias("debit_txn_id"),
        F.col("purchase_date").alias("debit_date"),
    )
    return assignments.join(debits, [*match_key, "debit_no"], "left").select(
        F.col("txn_id").alias("refund_txn_id"),
        "card_id",
        "merchant_id",
        "amount_brl",
        "debit_txn_id",
        F.datediff("purchase_date", "debit_date").alias("days"),
    )


def _sentinel_intervals(txns: DataFrame) -> DataFrame:
    """Build open-ended sentinel intervals after each account's last debit and last credit."""

    def sentinel(for_debits: bool) -> dict[str, Column]:
        total_cents = F.sum(
            F.when(F.col("is_debit") == for_debits, F.col("size")).otherwise(0)
        )
        return {"is_debit": F.lit(for_debits), "start": total_cents}

    sentinels = txns.groupBy("account").agg(
        struct_array([sentinel(True), sentinel(False)]).alias("ends")
    )
    return sentinels.select("account", F.inline("ends"))
