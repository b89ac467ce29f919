"""Wallet ledger jobs."""

from pyspark.sql import DataFrame, SparkSession

from storefront.operators import wallet as W
from storefront.plans.publishing import published
from storefront.sources.tables import load_log, read_table


def _ledger(spark, source):
    return read_table(spark, source, "wallet_ledger")


def wallet_history(spark: SparkSession, source: str) -> DataFrame:
    return W.wallet_history(_ledger(spark, source))


def wallet_statement(spark: SparkSession, source: str) -> DataFrame:
    return W.wallet_statement(read_table(spark, source, "users"), _ledger(spark, source))


def running_balance(spark: SparkSession, source: str) -> DataFrame:
    return W.running_balance(_ledger(spark, source))


def ledger_chain_check(spark: SparkSession, source: str) -> DataFrame:
    return W.ledger_chain_check(_ledger(spark, source))


def wallet_balance_check(spark: SparkSession, source: str) -> DataFrame:
    return W.wallet_balance_check(read_table(spark, source, "users"), _ledger(spark, source))


def wallet_liability_by_month(spark: SparkSession, source: str) -> DataFrame:
    return W.wallet_liability_by_month(_ledger(spark, source))


def apply_wallet_topups(spark: SparkSession, source: str) -> DataFrame:
    """Judge the top-ups; publishes the raised balances and the ledger with one entry for each."""
    users, ledger = read_table(spark, source, "users"), _ledger(spark, source)
    return published(
        spark, "top-ups", lambda: W.apply_wallet_topups(users, load_log(spark, source, "shopper_commands")),
        lambda outcomes: {
            "users": W.raise_balances(users, outcomes),
            "wallet_ledger": ledger.unionByName(W.topup_ledger_entries(outcomes, ledger)),
        },
    ).select("seq", "user_id", "reason", "amount", "balance_after", "note")


WALLET_HISTORY_SQL = W.WALLET_HISTORY_SQL
WALLET_STATEMENT_SQL = W.WALLET_STATEMENT_SQL
RUNNING_BALANCE_SQL = W.RUNNING_BALANCE_SQL
LEDGER_CHAIN_CHECK_SQL = W.LEDGER_CHAIN_CHECK_SQL
WALLET_BALANCE_CHECK_SQL = W.WALLET_BALANCE_CHECK_SQL
WALLET_LIABILITY_BY_MONTH_SQL = W.WALLET_LIABILITY_BY_MONTH_SQL
