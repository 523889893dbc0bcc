"""Reissued statements. Each is a full snapshot, and the latest revision supersedes earlier ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions.statement_names import statement_month
from cardmart.model import CHARGE_KEY, LINE_KEY, RAW_FIELDS, TOTAL_TYPE
from cardmart.operators.cleaning import clean_transactions
from cardmart.operators.joins import salted_join, lookup_join, union_by_name
from cardmart.sources.scratch import scratch_scope, stage
from cardmart.sources.store import Store

TRANSACTIONS = "transactions"
APPLIED_REVISIONS = "applied_revisions"
APPLIED_REVISIONS_SCHEMA = "source_file string, revision bigint"
INITIAL_REVISION = 1


def store_initial_revisions(raw_df: DataFrame, store: Store) -> None:
    """Overwrite the transactions table with initial revisions, partitioned by statement month."""
    initial_df = raw_df.withColumn("revision", F.lit(INITIAL_REVISION).cast("bigint"))
    transactions_write = store.replace(
        TRANSACTIONS, clean_transactions(initial_df, "revision"), statement_month()
    )
    if APPLIED_REVISIONS in store:
        store.publish(
            transactions_write,
            store.replace(APPLIED_REVISIONS, store.read(APPLIED_REVISIONS).limit(0)),
        )
    else:
        store.publish(transactions_write)


def apply_reissues(reissues_df: DataFrame, store: Store) -> DataFrame:
    """Upsert the latest revision of each reissued statement and return the updated table.

    Only month partitions with a reissue are rewritten. Applied revisions are tracked in a separate
    table, so a late-arriving stale revision is ignored even if the newer one produced no rows.
    """
    applied_df = store.read_or_empty(APPLIED_REVISIONS, APPLIED_REVISIONS_SCHEMA)
    max_applied_df = applied_df.groupBy("source_file").agg(
        F.max("revision").alias("applied")
    )
    is_newer = F.isnull("applied") | (F.col("revision") > F.col("applied"))
    with scratch_scope(store.spark):
        latest_df = lookup_join(
            get_latest_revisions(reissues_df), max_applied_df, "source_file", "left"
        )
        updates_df = stage(latest_df.filter(is_newer))
        revisions_write = store.append(
            APPLIED_REVISIONS, updates_df.select("source_file", "revision").distinct()
        )
        transactions_write = store.upsert(
            TRANSACTIONS,
            clean_transactions(updates_df, "revision"),
            keys=revisions_write.rows.select("source_file"),
            part=statement_month(),
        )
    store.publish(transactions_write, revisions_write)
    return store.read(TRANSACTIONS)


def get_latest_revisions(reissues_df: DataFrame) -> DataFrame:
    """Return the deduplicated raw lines of each statement's latest revision."""
    lines_df = stage(reissues_df.select(*LINE_KEY, "revision", *RAW_FIELDS).distinct())
    max_revisions_df = lines_df.groupBy("source_file").agg(
        F.max("revision").alias("revision")
    )
    return salted_join(
        lines_df,
        max_revisions_df,
        ["source_file", "revision"],
        ["line_no"],
        "left_semi",
    )


def diff_reissues(raw_df: DataFrame, reissues_df: DataFrame) -> DataFrame:
    """Return charges added, removed or changed in count between the initial and latest revisions.

    Line numbers shift between revisions, so charges are matched by content and counted. A corrected
    amount appears as one removal and one addition. ``delta`` is the change in the billed amount.
    """
    reissued_files_df = reissues_df.select("source_file").distinct()
    initial_df = salted_join(
        raw_df, reissued_files_df, ["source_file"], ["line_no"], "left_semi"
    )
    lines_df = clean_transactions(
        union_by_name([initial_df, get_latest_revisions(reissues_df)]), "revision"
    )

    before = F.col("copies_before")
    after = F.col("copies_after")
    change_type = (
        F.when(before == 0, "added").when(after == 0, "removed").otherwise("recounted")
    )
    delta = ((after - before) * F.col("amount_brl")).cast(TOTAL_TYPE)
    return (
        lines_df.groupBy("source_file", *CHARGE_KEY)
        .agg(
            F.count_if(F.isnull("revision")).alias("copies_before"),
            F.count("revision").alias("copies_after"),
        )
        .filter(before != after)
        .withColumns({"change": change_type, "delta": delta})
    )
