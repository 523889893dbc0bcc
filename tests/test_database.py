"""Tests for JDBC loads, using a database embedded in the test process."""

import pytest

from cardmart.model import DIM_MERCHANT
from cardmart.sources.database import URL_SETTING, Database, configured_database
from tests.building import make_dataframe
from tests.comparing import rows


def test_ddl_is_schema_qualified_and_declares_exact_natural_keys(spark):
    database = Database(spark, "jdbc:postgresql://db.invalid/cards", schema="mart")
    assert database.create_statement(DIM_MERCHANT) == (
        'CREATE TABLE "mart".dim_merchant '
        '("merchant_id" BIGINT NOT NULL, "merchant" VARCHAR(200) NOT NULL)'
    )
    constraints = [
        ddl.removeprefix('ALTER TABLE "mart".') for ddl in database.key_statements()
    ]
    assert len(constraints) == 5 + 4 + 4
    assert {
        'fact_transaction ADD PRIMARY KEY ("txn_id")',
        'dim_card ADD UNIQUE ("holder", "card_last4")',
        'fact_transaction ADD FOREIGN KEY ("card_id") REFERENCES "mart".dim_card',
    } <= set(constraints)
    derby_constraints = Database(spark, "jdbc:derby:x").key_statements()
    assert [ddl for ddl in derby_constraints if "UNIQUE" in ddl] == [
        'ALTER TABLE "dw".dim_date ADD UNIQUE ("purchase_date")'
    ]


def test_task_retry_does_not_duplicate_rows(spark, monkeypatch):
    database = configured_database(spark)
    records = [
        {"merchant_id": merchant_id, "merchant": f"LOJA {merchant_id}"}
        for merchant_id in range(10)
    ]
    merchants_df = make_dataframe(spark, DIM_MERCHANT.schema, records)
    original_insert = database._insert

    def insert_with_task_retry(table, pending_df):
        monkeypatch.undo()
        original_insert(table, pending_df.union(pending_df.filter("merchant_id < 3")))

    monkeypatch.setattr(database, "_insert", insert_with_task_retry)
    database.recreate(DIM_MERCHANT)
    database.fill(DIM_MERCHANT, merchants_df)
    assert rows(database.read(DIM_MERCHANT)) == rows(merchants_df)


def test_database_url_is_read_from_session_config(spark, configure):
    configure({URL_SETTING: "jdbc:derby:memory:named;create=true"})
    assert configured_database(spark).url == "jdbc:derby:memory:named;create=true"
