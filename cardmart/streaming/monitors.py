"""Stateful streaming monitors that update their results as late data arrives.

Each monitor keeps one bounded-size state row per key and emits only the keys updated by a batch.
Results are written as revisions, which the reader function following each stream merges on read.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmart.functions.dates import month_start, months_apart
from cardmart.functions.money import cents, from_cents, is_debit, total
from cardmart.functions.statement_names import filter_regular_statements
from cardmart.model import CHARGE_KEY, LINE_KEY
from cardmart.operators.cleaning import validate_lines, clean_transactions, is_accepted
from cardmart.operators.joins import lookup_join, union_by_name
from cardmart.operators.screening import prefilter_by_key
from cardmart.sources.journal import add_batch, latest, revise
from cardmart.sources.scratch import stage
from cardmart.sources.store import Draft, Store
from cardmart.streaming.sink import Stream

ALERTS = "spend_alerts"
GAPS = "statement_gaps"
REVISIONS = "revisions"
SIGHTINGS = "sightings"
REPEATS = "repeated_charges"

SPEND_LIMIT = Decimal("5000.00")
CARD_MONTH_KEY = ("holder", "card_last4", "month_start")
REVISION_KEY = ("source_file", "revision")
DAYS_OF_MONTH = range(1, 32)


def alert_on_card_spend(
    raw_lines: DataFrame, store: Store, limit: Decimal = SPEND_LIMIT
) -> Stream:
    """Maintain ``spend_alerts``: cards whose monthly debits exceed the limit, and on which date.

    The state holds 31 daily sums per card and month, so late data can move that date earlier.
    """
    limit_cents = int(limit * 100)
    daily_sums = ", ".join(f"sum(if(day = {day}, cents, 0))" for day in DAYS_OF_MONTH)
    months_over_limit = (
        clean_transactions(raw_lines)
        .filter(is_debit())
        .withColumns(
            {
                "month_start": month_start("purchase_date"),
                "day": F.dayofmonth("purchase_date"),
                "cents": cents(),
            }
        )
        .groupBy(*CARD_MONTH_KEY)
        .agg(
            F.sum("cents").alias("month_cents"),
            F.expr(f"array({daily_sums})").alias("days"),
        )
        .filter(F.col("month_cents") > limit_cents)
    )

    def write_batch(batch: DataFrame) -> list[Draft]:
        running_total = F.sum("cents").over(
            Window.partitionBy(*CARD_MONTH_KEY).orderBy("days_in")
        )
        alerts = (
            batch.select(
                *CARD_MONTH_KEY, F.posexplode("days").alias("days_in", "cents")
            )
            .withColumn("so_far", running_total)
            .filter(F.col("so_far") > limit_cents)
            .groupBy(*CARD_MONTH_KEY)
            .agg(
                F.date_add("month_start", F.min("days_in")).alias("crossed_on"),
                from_cents(F.min("so_far")).alias("total_at_crossing"),
                from_cents(F.max("so_far")).alias("month_total"),
            )
        )
        return revise(store, ALERTS, stage(alerts, store.spark), CARD_MONTH_KEY)

    return Stream(months_over_limit, store, write_batch, "update")


def spend_alerts(store: Store) -> DataFrame:
    """Read the current alerts written by ``alert_on_card_spend``."""
    return latest(store, ALERTS, CARD_MONTH_KEY)


def track_missing_statements(raw_lines: DataFrame, store: Store) -> Stream:
    """Maintain ``statement_gaps``: the ranges of months for which an account has no statement.

    A late statement shrinks, splits or closes a gap, so an account's gaps are replaced together.
    """
    account_months = (
        filter_regular_statements(raw_lines)
        .groupBy("account")
        .agg(F.sort_array(F.collect_set(month_start("due_date"))).alias("seen"))
    )

    def write_batch(batch: DataFrame) -> list[Draft]:
        next_months = F.slice("seen", 2, F.size("seen")).alias("after")
        month_pairs = F.arrays_zip(F.col("seen").alias("before"), next_months)
        gaps = F.filter(
            month_pairs, lambda pair: pair["after"] > F.add_months(pair["before"], 1)
        )
        updated_gaps = stage(batch.select("account", gaps.alias("gaps")), store.spark)
        return revise(store, GAPS, updated_gaps, ["account"])

    return Stream(account_months, store, write_batch, "update")


def statement_gaps(store: Store) -> DataFrame:
    """Read the current gaps written by ``track_missing_statements``, one row per gap."""
    return (
        latest(store, GAPS, ["account"])
        .select("account", F.inline("gaps"))
        .select(
            "account",
            F.add_months("before", 1).alias("first_missing"),
            F.add_months("after", -1).alias("last_missing"),
            (months_apart("after", "before") - 1).alias("months"),
        )
    )


def track_reissues(reissued_lines: DataFrame, store: Store) -> Stream:
    """Maintain ``revisions``: running line counts and the total amount per statement revision.

    The feed is unordered and has duplicates, so every line's key is kept in deduplication state.
    """
    revisions = (
        validate_lines(reissued_lines.dropDuplicates([*LINE_KEY, "revision"]))
        .groupBy("source_file", "revision")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(is_accepted()).alias("n_accepted"),
            total(where=is_accepted()).alias("total"),
        )
    )

    def write_batch(batch: DataFrame) -> list[Draft]:
        return revise(store, REVISIONS, stage(batch, store.spark), REVISION_KEY)

    return Stream(revisions, store, write_batch, "update")


def read_latest_revisions(store: Store) -> DataFrame:
    """Read the latest revision of each statement recorded by ``track_reissues``."""
    return (
        latest(store, REVISIONS, REVISION_KEY)
        .groupBy("source_file")
        .agg(
            F.max("revision").alias("revision"),
            F.count("*").alias("revisions_seen"),
            *(
                F.max_by(name, "revision").alias(name)
                for name in ("n_lines", "n_accepted", "total")
            ),
        )
    )


def track_repeated_lines(raw_lines: DataFrame, store: Store) -> Stream:
    """Record a duplicate charge in ``repeated_charges`` once it appears in a second statement.

    The state is one small row per charge: its digest and the min and max hash of its file names.
    The number of files per charge is unbounded, so occurrences are appended to ``sightings``
    instead of being kept in state.
    """
    digest = F.unhex(F.md5(F.to_json(F.struct(*CHARGE_KEY))))
    lines = clean_transactions(raw_lines, "received_at").select(
        digest.alias("digest"), *CHARGE_KEY, "source_file", "received_at"
    )
    file_hash = F.xxhash64("source_file")
    duplicate_flags = lines.groupBy("digest").agg(
        (F.min(file_hash) < F.max(file_hash)).alias("is_repeat")
    )

    def write_batch(batch: DataFrame) -> list[Draft]:
        batch = stage(batch, store.spark)
        return [
            *add_batch(
                store, SIGHTINGS, batch.filter(F.isnull("is_repeat")).drop("is_repeat")
            ),
            *add_batch(
                store,
                REPEATS,
                batch.filter("is_repeat").select("digest"),
                DataFrame.distinct,
            ),
        ]

    return Stream(
        union_by_name([lines, duplicate_flags.filter("is_repeat")]),
        store,
        write_batch,
        "update",
    )


def read_repeated_lines(store: Store) -> DataFrame:
    """Return each duplicate charge with its earliest file and line counts in that and other files.

    Occurrences are prefiltered, so only candidate matches are shuffled even when there are too
    many duplicates to broadcast.
    """
    duplicates = store.read(REPEATS)
    candidates = prefilter_by_key(store.read(SIGHTINGS), duplicates, ["digest"])
    occurrences = lookup_join(candidates, duplicates.distinct(), "digest")
    counts_per_file = occurrences.groupBy(*CHARGE_KEY, "source_file").agg(
        F.count("*").alias("n"), F.min("received_at").alias("received_at")
    )
    first_file = F.min(F.struct("received_at", "source_file", "n"))
    return counts_per_file.groupBy(*CHARGE_KEY).agg(
        F.count("*").alias("files"),
        first_file["source_file"].alias("first_file"),
        first_file["n"].alias("n_kept"),
        (F.sum("n") - first_file["n"]).alias("n_repeated"),
    )
