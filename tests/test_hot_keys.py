"""Data skew tests with a third of the rows on one key and automatic broadcast joins disabled.

No single task should read close to a third of the rows from a shuffle.
"""

import pytest
from pyspark.sql import functions as F

from cardmart.model import DIMENSION_IDS, FACT, Star
from cardmart.models.queries import TRAINING_CUTOFF
from cardmart.models.recommendations import recommend_merchants
from cardmart.operators import star
from cardmart.operators.charges import dedup_across_statements
from cardmart.operators.cleaning import clean_transactions
from cardmart.operators.components import connected_components, label_components
from cardmart.operators.joins import salted_join
from cardmart.plans.reissues import diff_reissues
from cardmart.reports.standard import foreign_transactions, warehouse_summary
from cardmart.sources.scratch import stage
from tests.building import line, make_raw_lines, make_star, transaction
from tests.comparing import rows

ROW_COUNT = 12_000
# SQL expressions derived from the row ID.
NUMBER, KEY = "id", "if(id % 3 = 0, 0, id)"


@pytest.fixture
def largest_task(spark, configure, request):
    """Return a function that runs a query and reports the maximum shuffle records read by any task."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    to_java_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def measure(build_df) -> int:
        sc.setLocalProperty("spark.jobGroup.id", request.node.name)
        build_df().write.format("noop").mode("append").save()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(request.node.name))
        return max(
            task.taskMetrics().get().shuffleReadMetrics().recordsRead()
            for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}
            for task in to_java_list(status_store.taskList(stage_id, 0, 100))
        )

    return measure


def replicate_row(template_df, **overrides):
    """Replicate the template row ROW_COUNT times, overriding columns with SQL expressions over `id`."""
    values = {
        name: F.lit(value) for name, value in template_df.first().asDict().items()
    }
    values |= {name: F.expr(expression) for name, expression in overrides.items()}
    columns = (
        values[name].cast(dtype).alias(name) for name, dtype in template_df.dtypes
    )
    return stage(template_df.sparkSession.range(ROW_COUNT).select(*columns))


def test_plain_join_exceeds_skew_threshold(spark, largest_task):
    skewed_df = stage(spark.range(ROW_COUNT).selectExpr(f"{KEY} AS id"))
    assert (
        largest_task(lambda: skewed_df.join(spark.range(ROW_COUNT), "id"))
        > ROW_COUNT / 3
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    skewed_df = spark.range(300).selectExpr("id", f"nullif({KEY}, 1) AS key")
    lookup_df = spark.range(0, 300, 2).selectExpr("id AS key", "id * 2 AS twice")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], ["id"], how)
    assert rows(joined_df) == rows(skewed_df.join(lookup_df, "key", how))


def test_dedup_handles_hot_charge_key(spark, largest_task):
    overrides = {"line_no": NUMBER, "merchant_raw": KEY, "source_file": "id % 7"}
    lines_df = clean_transactions(
        replicate_row(make_raw_lines(spark, [line()]), **overrides)
    )
    assert largest_task(lambda: dedup_across_statements(lines_df)) < ROW_COUNT / 4


def test_diff_reissues_handles_hot_statement_key(spark, largest_task):
    raw_df = replicate_row(
        make_raw_lines(spark, [line()]), line_no=NUMBER, source_file=KEY
    )
    reissued_df = raw_df.withColumn("revision", F.lit(2))
    assert largest_task(lambda: diff_reissues(raw_df, reissued_df)) < ROW_COUNT / 4


def test_load_handles_hot_merchant_key(spark, largest_task):
    raw_df = replicate_row(
        make_raw_lines(spark, [line()]),
        line_no=NUMBER,
        merchant_raw=KEY,
        holder_raw=KEY,
    )

    def load():
        warehouse = star.build_star(star.assign_txn_ids(raw_df, clean_transactions))
        return star.with_natural_keys(stage(warehouse.facts), warehouse)

    assert largest_task(load) < ROW_COUNT / 4


@pytest.mark.parametrize("report", [warehouse_summary, foreign_transactions])
def test_report_handles_hot_merchant_key(spark, largest_task, report):
    template_star = make_star(spark, [transaction()])
    id_overrides = dict.fromkeys(["txn_id", *DIMENSION_IDS], NUMBER)
    fact_overrides = id_overrides | {
        "card_id": KEY,
        "merchant_id": KEY,
        "amount_usd": "1",
    }
    skewed_star = Star.of(
        lambda table: replicate_row(
            template_star[table], **(fact_overrides if table is FACT else id_overrides)
        )
    )
    assert largest_task(lambda: report(skewed_star)) < ROW_COUNT / 4


def test_identical_recommendations_across_cards_do_not_cause_skew(spark, largest_task):
    template_star = make_star(spark, [transaction()])
    id_overrides = {
        "date_id": NUMBER,
        "card_id": NUMBER,
        "merchant_id": "greatest(3 - id, 0)",
    }
    skewed_star = Star.of(
        lambda table: replicate_row(template_star[table], **id_overrides)
    )
    assert (
        largest_task(
            lambda: recommend_merchants(skewed_star, TRAINING_CUTOFF, 1, well_known=1)
        )
        < ROW_COUNT / 3
    )


def test_connected_components_handles_high_degree_nodes_at_either_endpoint(
    spark, largest_task
):
    endpoint_exprs = "if(id % 2 = 0, -1, id) AS a", "if(id % 2 = 0, id, -2) AS b"
    edges_df = spark.range(ROW_COUNT).selectExpr(*endpoint_exprs)
    assert largest_task(lambda: connected_components(edges_df)) < ROW_COUNT / 4


def test_label_components_handles_hot_node_key(spark, largest_task):
    skewed_df = stage(spark.range(ROW_COUNT).selectExpr("id", f"{KEY} AS node"))
    edges_df = spark.range(1).selectExpr("id AS a", "id + 1 AS b")
    assert (
        largest_task(lambda: label_components(skewed_df, "node", edges_df))
        < ROW_COUNT / 4
    )
    component_sizes_df = (
        label_components(skewed_df, "node", edges_df).groupBy("component").count()
    )
    assert rows(component_sizes_df.filter("count > 1").select("count")) == [
        (ROW_COUNT // 3 + 1,)
    ]
