"""Group accounts into households by shared cardholders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions.money import cents, from_cents, is_debit
from cardmart.functions.statement_names import filter_regular_statements
from cardmart.model import NOT_GIVEN
from cardmart.operators.components import label_components
from cardmart.operators.joins import lookup_join
from cardmart.sources.scratch import stage

# Holder names that do not identify a person and are treated as null.
PLACEHOLDER_NAMES = (NOT_GIVEN, "-", "")


def linked_accounts(lines: DataFrame) -> DataFrame:
    """Assign each account to a household, with its account count, holder count and total debits.

    A household is identified by its lowest account. Each of a holder's accounts is linked to the
    holder's lowest account rather than pairwise, so links grow linearly with accounts per holder.
    """
    holder = F.when(~F.col("holder").isin(*PLACEHOLDER_NAMES), F.col("holder")).alias(
        "holder"
    )
    memberships = stage(
        filter_regular_statements(lines)
        .groupBy("account", holder)
        .agg(F.sum(F.when(is_debit(), cents())).alias("cents"))
    ).withColumn("number", F.col("account").cast("bigint"))
    first_accounts = memberships.groupBy("holder").agg(F.min("number").alias("first"))
    with_first_account = lookup_join(memberships, first_accounts, "holder", "left")

    # Count each holder only on their lowest account, so they are counted once per household.
    accounts = with_first_account.groupBy("account", "number").agg(
        F.count_if(F.col("first") == F.col("number")).alias("holders"),
        F.sum("cents").alias("cents"),
    )
    links = with_first_account.select(
        F.col("number").alias("a"), F.col("first").alias("b")
    )
    accounts = stage(label_components(accounts, "number", links))
    households = accounts.groupBy("component").agg(
        F.min("account").alias("household"),
        F.count("*").alias("n_accounts"),
        F.sum("holders").alias("n_holders"),
        from_cents(F.sum("cents")).alias("household_debits"),
    )
    members = accounts.select("account", "component")
    return lookup_join(members, households, "component").drop("component")
