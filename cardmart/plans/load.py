"""Full and incremental warehouse loads.

Loads follow the write-audit-publish pattern: all tables are written, validated and then published
atomically, along with updated control totals and a run log entry. Readers see the previous version
until then, and an interrupted load can simply be rerun.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from cardmart.audits.constraints import require_column_rules, require_keys
from cardmart.audits.validation import metrics_per_file, validate_load
from cardmart.model import DIMENSIONS, FACT, Star, Table
from cardmart.operators.charges import exclude_known_statements
from cardmart.operators.cleaning import get_accepted_lines, is_accepted
from cardmart.operators.joins import count_keys
from cardmart.operators.star import (
    build_dimension,
    build_facts,
    build_star,
    get_max_id,
    deduplicate_members,
    assign_txn_ids,
)
from cardmart.plans import run_log
from cardmart.plans.quarantine import QUARANTINE, require_no_defects, set_aside, triage
from cardmart.session import run_concurrently
from cardmart.sources.journal import add_batch
from cardmart.sources.scratch import scratch_scope, stage
from cardmart.sources.statements import parse_fields, data_lines, read_statements
from cardmart.sources.store import Draft, Store
from cardmart.sources.warehouse import (
    draft_added_figures,
    draft_control_totals,
    draft_warehouse,
    get_fact_totals,
    open_or_empty,
    open_warehouse,
)

Step = Callable[[DataFrame], DataFrame]


def load_warehouse(
    spark: SparkSession,
    source: str,
    target: str,
    strict: bool = False,
    rules: Sequence[Step] = (),
) -> Star:
    """Load the statement files in the ``source`` directory, overwriting ``target``.

    Lines that cannot be parsed or stored go to the ``quarantine`` table. With ``strict`` they fail
    the load instead, unless an invalid date is their only defect. ``rules`` are additional
    transformations of the cleaned lines, such as those in ``cardmart.operators.charges``.
    """
    store = Store(spark, target)
    with scratch_scope(spark):
        lines = data_lines(spark, source)
        triaged_df = assign_txn_ids(
            lines, lambda sorted_df: triage(parse_fields(sorted_df)), is_accepted()
        )
        if strict:
            require_no_defects(set_aside(triaged_df))
        accepted_df = get_accepted_lines(triaged_df, FACT.id)
        for rule in rules:
            accepted_df = assign_txn_ids(rule(accepted_df.drop(FACT.id)))
        _replace_warehouse(triaged_df, accepted_df, store)
    return open_warehouse(store)


def full_refresh(raw: DataFrame, store: Store) -> Star:
    """Rebuild the warehouse and its quarantine table from raw lines. Surrogate keys restart."""
    with scratch_scope(store.spark):
        triaged_df = assign_txn_ids(raw, triage, is_accepted())
        _replace_warehouse(triaged_df, get_accepted_lines(triaged_df, FACT.id), store)
    return open_warehouse(store)


def append_statements(raw: DataFrame, store: Store) -> DataFrame:
    """Append statements that are not yet in the warehouse and return their facts.

    The load is idempotent, and existing rows and ids never change.
    """
    with scratch_scope(store.spark):
        triaged_df = prepare_append(
            exclude_known_statements(raw, open_or_empty(store).facts), store
        )
        source_files = triaged_df.select("source_file").distinct()
        quarantine_draft = store.upsert(QUARANTINE, set_aside(triaged_df), source_files)
        facts, drafts = draft_append(triaged_df, store, "append", offered=raw)
    store.publish(*drafts, quarantine_draft)
    return facts


def append_files(source: str, store: Store) -> DataFrame:
    """Run ``append_statements`` on the statement files in the ``source`` directory."""
    return append_statements(read_statements(store.spark, source), store)


def prepare_append(raw: DataFrame, store: Store) -> DataFrame:
    """Triage raw lines and assign ids to the accepted ones, continuing from the last fact id."""
    return assign_txn_ids(raw, triage, is_accepted(), after=_last_id(store, FACT))


def draft_append(
    triaged_df: DataFrame,
    store: Store,
    mode: str,
    offered: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> tuple[DataFrame, list[Draft]]:
    """Write and validate ``prepare_append`` output; return the new facts and drafts to publish.

    ``keep`` lists extra columns to retain on the facts. Each existing dimension is scanned once for
    the incoming keys. All other reads and writes scale with the size of the incoming batch.
    """
    spark = store.spark
    existing_star = open_or_empty(store)
    lines = get_accepted_lines(triaged_df, FACT.id)

    def add_members(dimension: Table) -> tuple[list[Draft], DataFrame]:
        join_keys = list(dimension.natural_key)
        key_counts = stage(count_keys(lines, join_keys))
        existing_members = deduplicate_members(
            existing_star[dimension].join(key_counts, join_keys, "left_semi"), dimension
        )
        lookup_df = stage(key_counts.join(existing_members, join_keys, "left"))
        unmatched_df = lookup_df.filter(lookup_df[dimension.id].isNull()).drop(
            dimension.id
        )
        new_members = build_dimension(
            unmatched_df, dimension, after=_last_id(store, dimension), counted=True
        )
        members = lookup_df.dropna(subset=dimension.id).unionByName(
            new_members.select(lookup_df.columns)
        )
        return (
            add_batch(store, dimension.name, new_members.select(*dimension.columns)),
            members,
        )

    table_drafts, members = zip(
        *run_concurrently(spark, (partial(add_members, dim) for dim in DIMENSIONS))
    )
    facts = build_facts(lines, dict(zip(DIMENSIONS, members)), keep)
    table_drafts = [*table_drafts, add_batch(store, FACT.name, facts)]
    increment = Star(*(drafts[-1].rows for drafts in table_drafts))

    file_metrics = stage(metrics_per_file(increment.facts))
    *_, control_drafts, reject_drafts, input_counts = run_concurrently(
        spark,
        [
            partial(require_keys, increment, members=Star(*members, increment.facts)),
            partial(require_column_rules, increment, file_metrics),
            partial(draft_added_figures, store, validate_load(increment, file_metrics)),
            partial(run_log.draft_rejects, store, triaged_df),
            partial(run_log.count_intake, triaged_df, offered),
        ],
    )
    log_drafts = run_log.draft_entry(
        store,
        mode,
        input_counts,
        increment.facts.count(),
        *get_fact_totals(control_drafts)
    )
    return increment.facts, list(
        chain(*table_drafts, control_drafts, reject_drafts, log_drafts)
    )


def _last_id(store: Store, table: Table) -> int:
    """Return the highest id, or 0. Ids increase across appends, so older rows need not be read."""
    max_ids = (get_max_id(df, table) for df in store.newest_first(table.name))
    return next((max_id for max_id in max_ids if max_id is not None), 0)


def _replace_warehouse(
    triaged_df: DataFrame, accepted_df: DataFrame, store: Store
) -> None:
    table_drafts, quarantine_draft, reject_drafts, input_counts = run_concurrently(
        store.spark,
        [
            lambda: draft_warehouse(build_star(accepted_df), store),
            partial(store.replace, QUARANTINE, set_aside(triaged_df)),
            partial(run_log.draft_rejects, store, triaged_df),
            partial(run_log.count_intake, triaged_df),
        ],
    )
    new_star = Star.of(lambda table: table_drafts[table].rows)

    def draft_audit_records(file_metrics: DataFrame) -> list[Draft]:
        control_drafts = draft_control_totals(
            store, validate_load(new_star, file_metrics)
        )
        fact_count, total = get_fact_totals(control_drafts)
        return control_drafts + run_log.draft_entry(
            store, "refresh", input_counts, fact_count, fact_count, total
        )

    def validate_and_draft_audit_records() -> list[Draft]:
        file_metrics = stage(metrics_per_file(new_star.facts))
        jobs = [
            partial(draft_audit_records, file_metrics),
            partial(require_column_rules, new_star, file_metrics),
        ]
        return run_concurrently(store.spark, jobs)[0]

    _, audit_drafts = run_concurrently(
        store.spark, [partial(require_keys, new_star), validate_and_draft_audit_records]
    )
    store.publish(
        *table_drafts.values(), quarantine_draft, *reject_drafts, *audit_drafts
    )
