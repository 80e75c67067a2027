"""Bringing the account and device tables up to date from all three feeds, run after run.

Each run reads the accounts and devices that the run before it committed and nothing else of it, so
the chain may stop after any run and go on later.
"""

from __future__ import annotations

import uuid
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession

from keelson.plans.accounts import account_changes_applied
from keelson.plans.changes import apply_changes
from keelson.plans.common import output_store
from keelson.plans.views import quota_decisions, tables_after_requests
from keelson.sources.store import commit_tables, settle
from keelson.sources.tables import ACCOUNT_COLUMNS, DEVICE_COLUMNS, read_table
from keelson.streaming.ledger import BatchLedger


def requests_applied(accounts: DataFrame, devices: DataFrame, requests: DataFrame) -> dict[str, DataFrame]:
    decisions, new_accounts, _, _ = quota_decisions(SimpleNamespace(accounts=accounts, devices=devices, device_requests=requests))
    return tables_after_requests(accounts, devices, settle(decisions.drop("email"), "request-decisions"), new_accounts)


def device_changes_applied(accounts: DataFrame, devices: DataFrame, changes: DataFrame) -> dict[str, DataFrame]:
    return {"accounts": accounts.select(*ACCOUNT_COLUMNS), **apply_changes(devices, changes, accounts)}


#: The runs in order; each takes the accounts, the devices and its feed to the next tables.
RUNS = {"device_requests": requests_applied, "device_changes": device_changes_applied, "account_changes": account_changes_applied}


def run_feeds(spark: SparkSession, folder: str, work_dir: str, runs: int = len(RUNS)) -> BatchLedger:
    """Do the first ``runs`` runs, apart from those already committed.

    Every attempt at a run writes to a folder of its own, with refused rows and audit lines beside
    the tables.  The ledger names the folder once it is complete.
    """
    ledger = BatchLedger(spark, work_dir)
    done = ledger.latest_batch() or 0
    for number, (feed, apply) in enumerate(RUNS.items(), 1):
        if done < number <= runs:
            before = ledger.previous_state(number) or folder
            tables = apply(*[read_table(spark, before, name) for name in ("accounts", "devices")], read_table(spark, folder, feed))
            place = f"{ledger.state_dir(number)}-{uuid.uuid4().hex[:12]}"
            commit_tables(spark, place, tables)
            ledger.commit(number, place)
    return ledger


def apply_all_feeds(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every device left after requests, device changes and account changes, with its account's email."""
    last = run_feeds(spark, folder, output_store(spark, "all-feeds", out_dir).root).latest_state()
    owners = read_table(spark, last, "accounts").select("account_id", "email")
    return read_table(spark, last, "devices").join(owners, "account_id", "left").select(*DEVICE_COLUMNS, "email")
