"""Test the physical plan properties needed for performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from cardmart.catalog import all_queries
from cardmart.functions.statement_names import filter_statement_month
from cardmart.operators.cleaning import clean_transactions
from cardmart.operators.joins import lookup_join
from cardmart.reports import standard
from cardmart.sources.statements import read_statements
from cardmart.sources.tables import read_star, read_table
from tests.comparing import physical_plan


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.debug.maxToStringFields": "100",
        }
    )


def test_cleaning_does_not_shuffle_and_parses_each_date_once(spark, odd_dir):
    plan = physical_plan(
        clean_transactions(read_table(spark, odd_dir, "statement_lines"))
    )
    assert "Exchange" not in plan
    assert plan.count("as date)") == 1


@pytest.mark.parametrize(
    "step, fields",
    [
        ("parse_purchase_dates", ["date"]),
        ("drop_invalid_dates", ["date"]),
        ("calendar_parts", ["date"]),
        ("calendar_names", ["date"]),
        ("clean_cardholders", ["holder", "card"]),
        ("clean_categories", ["category"]),
        ("clean_merchants", ["merchant"]),
        ("normalize_amounts", ["usd", "rate", "brl"]),
        ("split_installments", ["installment"]),
    ],
)
def test_cleaning_step_prunes_unused_columns(spark, odd_dir, step, fields):
    plan = physical_plan(all_queries()[step](spark, odd_dir))
    raw_schema = ",".join(f"{field}_raw:string" for field in fields)
    assert f"ReadSchema: struct<source_file:string,line_no:bigint,{raw_schema}>" in plan
    assert "Exchange" not in plan


def test_statement_month_filter_is_pushed_down_through_cleaning(spark, odd_dir):
    cleaned_df = clean_transactions(read_table(spark, odd_dir, "statement_lines"))
    plan = physical_plan(filter_statement_month(cleaned_df, "2024-03"))
    assert "StringStartsWith(source_file,Fatura_2024-03)" in plan


def test_top_merchants_uses_column_pruning_and_predicate_pushdown(spark, odd_dir):
    plan = physical_plan(standard.top_merchants(read_star(spark, odd_dir)))
    assert "struct<merchant_id:bigint,amount_brl:decimal(12,2)>" in plan
    assert "GreaterThan(amount_brl,0.00)" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("report", standard.REPORTS)
def test_reports_do_not_force_broadcast_joins(spark, odd_dir, configure, report):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "Broadcast" not in physical_plan(
        standard.REPORTS[report](read_star(spark, odd_dir))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_partitions(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    skewed_df = spark.range(100_000).select(
        join_key.alias("key"), F.xxhash64("id").alias("payload")
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key", how)
    joined_df = joined_df.agg(*(F.max(column) for column in joined_df.columns))
    joined_df.collect()
    assert "Join(skew=true)" in physical_plan(joined_df)
