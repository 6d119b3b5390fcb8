"""Account ledger replay over ``ledger_entries``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators.ledger import replay_ledger
from tallyframe.sources.tables import read_table, unique_rows


def replay_account_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each account's postings in order; report balances, counts,
    fees and interest due (reported, not credited)."""
    entries = unique_rows(read_table(spark, data_dir, "ledger_entries"), ["entry_id"])
    return replay_ledger(entries)
