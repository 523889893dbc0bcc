"""Read and write the star schema and its control totals, and register its SQL catalog views."""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.audits.validation import sum_validation_metrics, validate_load
from cardmart.model import DIMENSIONS, FACT, TABLES, Star, Table
from cardmart.session import run_concurrently
from cardmart.sources.folders import Folder, literal_path
from cardmart.sources.journal import add_batch
from cardmart.sources.store import Draft, Store

# Control totals: eight overall metrics rewritten by every load, and append-only per-file metrics.
TOTALS = "load_totals"
FILES = "load_files"

Drafts = dict[Table, Draft]


def open_warehouse(store: Store) -> Star:
    """Read the five tables as last published. Raises if the store contains no warehouse."""
    return Star.of(lambda table: store.read(table.name))


def open_or_empty(store: Store) -> Star:
    """Read the five tables as last published, or return empty tables before the first load."""
    return Star.of(lambda table: store.read_or_empty(table.name, table.schema))


def draft_warehouse(star: Star, store: Store) -> Drafts:
    """Write drafts that overwrite the warehouse: the four dimensions first, then the fact table."""
    writes = (partial(store.replace, table.name, star[table]) for table in DIMENSIONS)
    dimension_drafts = run_concurrently(store.spark, writes)
    return dict(zip(TABLES, [*dimension_drafts, store.replace(FACT.name, star.facts)]))


def write_warehouse(star: Star, store: Store) -> Star:
    """Publish a star schema as is, overwriting any existing one, and read it back."""
    drafts = draft_warehouse(star, store)
    draft_star = Star.of(lambda table: drafts[table].rows)
    store.publish(
        *drafts.values(), *draft_control_totals(store, validate_load(draft_star))
    )
    return open_warehouse(store)


def read_load_validation(store: Store) -> DataFrame:
    """Read the ``validate_load`` metrics recorded with the published tables."""
    return sum_validation_metrics(store.read(TOTALS), store.read(FILES))


def draft_control_totals(store: Store, validation: DataFrame) -> list[Draft]:
    """Write drafts that overwrite the control totals with new ``validate_load`` metrics."""
    is_per_file = F.col("section") == "file"
    writes = [
        partial(store.replace, TOTALS, validation.filter(~is_per_file)),
        partial(store.replace, FILES, validation.filter(is_per_file)),
    ]
    return run_concurrently(store.spark, writes)


def draft_added_figures(store: Store, validation: DataFrame) -> list[Draft]:
    """Write drafts that add the appended rows' ``validate_load`` metrics to the control totals."""
    previous = (
        store.read(TOTALS) if TOTALS in store else validate_load(open_or_empty(store))
    )
    metrics = sum_validation_metrics(previous, validation)
    is_per_file = F.col("section") == "file"
    totals_draft = store.replace(TOTALS, metrics.filter(~is_per_file))
    return [totals_draft, *add_batch(store, FILES, metrics.filter(is_per_file))]


def get_fact_totals(drafts: list[Draft]) -> tuple[int, Decimal]:
    """Return the fact table's total row count and net amount from the control total drafts."""
    [totals] = (draft.rows for draft in drafts if draft.table == TOTALS)
    return tuple(
        totals.filter(F.col("item") == "net").select("n", "amount").collect()[0]
    )


def register_views(store: Store, schema: str) -> None:
    """Create or replace a view for each published table, such as ``<schema>.dim_date``.

    The schema is created if it does not exist. The views stay pinned to the current version
    until they are registered again.
    """
    spark = store.spark
    root = Folder(spark, store.root).location
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)} LOCATION {_text(f'{root}/_schema')}"
    )
    for table in TABLES:
        table_dir = f"{store.root}/{table.name}/"
        subdirs = ",".join(
            folder.removeprefix(table_dir) for folder in store.folders(table.name)
        )
        path_glob = f"{literal_path(root)}/{table.name}/{{{subdirs}}}"
        spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(schema)}.{table.name} AS "
            f"SELECT {', '.join(table.columns)} FROM parquet.{_quote_identifier(path_glob)}"
        )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
