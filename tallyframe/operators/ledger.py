"""Ordered replay of account postings under balance-dependent fee rules.

A withdrawal's effect depends on the balance left by every earlier posting,
so the replay of one account is sequential by nature. The rows are hash
partitioned by account and sorted inside each partition; each task then
streams its partition's Arrow batches through a running state, keeping only
the current account in memory. Many accounts replay in parallel, and a very
long account costs time in one task but never memory beyond one batch.
"""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Withdrawal rule thresholds: free when the balance stays above this cushion,
# otherwise charged this fee rate when the balance still covers the amount.
FREE_WITHDRAWAL_CUSHION = Decimal("1000")
WITHDRAWAL_FEE_RATE = Decimal("0.1")

LEDGER_SCHEMA = ("account_id long, balance decimal(20,2), deposits long, withdrawals_applied long, "
                 "withdrawals_declined long, fees decimal(20,2), interest decimal(20,2)")

_CENT = Decimal("0.01")


def _money(v) -> Decimal:
    return Decimal(repr(float(v)))


class _Account:
    def __init__(self, account_id: int):
        self.account_id = account_id
        self.balance = Decimal(0)
        self.deposits = 0
        self.applied = 0
        self.declined = 0
        self.fees = Decimal(0)
        self.rate = Decimal(0)

    def post(self, kind: str, amount, rate) -> None:
        if rate is not None and not pd.isna(rate):
            self.rate = Decimal(repr(float(rate)))
        if amount is None or pd.isna(amount) or amount < 0:
            return
        a = _money(amount)
        if kind == "open":
            self.balance = a
        elif kind == "deposit":
            self.balance += a
            self.deposits += 1
        elif kind == "withdrawal":
            if self.balance - FREE_WITHDRAWAL_CUSHION > a:
                self.balance -= a
                self.applied += 1
            elif self.balance > a:
                fee = a * WITHDRAWAL_FEE_RATE
                self.balance -= a + fee
                self.fees += fee
                self.applied += 1
            else:
                self.declined += 1

    def row(self) -> dict:
        def r(x: Decimal) -> Decimal:
            return x.quantize(_CENT, rounding=ROUND_HALF_EVEN)
        return {"account_id": self.account_id, "balance": r(self.balance), "deposits": self.deposits,
                "withdrawals_applied": self.applied, "withdrawals_declined": self.declined,
                "fees": r(self.fees), "interest": r(self.balance * self.rate)}


def _replay(batches):
    current = None
    done = []
    for pdf in batches:
        for acc, kind, amount, rate in zip(pdf["account_id"], pdf["_kind"], pdf["amount"],
                                           pdf["interest_rate"]):
            if current is None or current.account_id != acc:
                if current is not None:
                    done.append(current.row())
                current = _Account(int(acc))
            current.post(kind, amount, rate)
        if len(done) >= 10000:
            yield pd.DataFrame(done)
            done = []
    if current is not None:
        done.append(current.row())
    if done:
        yield pd.DataFrame(done)


def replay_ledger(entries: DataFrame, partitions: int | None = None) -> DataFrame:
    """Final balance, counts, fees and interest due per account.

    ``entries`` needs account_id, entry_seq, entry_id, kind, amount and
    interest_rate, one row per posting (redeliveries already removed).
    Kinds are compared trimmed and lower-cased. Amounts stay exact; only the
    results are rounded to cents, half-even.
    """
    prepared = entries.select("account_id", "entry_seq", "entry_id",
                              F.lower(F.trim("kind")).alias("_kind"), "amount", "interest_rate")
    n = partitions or int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (prepared.repartition(n, "account_id")
               .sortWithinPartitions("account_id", "entry_seq", "entry_id"))
    return ordered.mapInPandas(_replay, LEDGER_SCHEMA)
