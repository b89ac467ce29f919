"""Purchase request jobs: baskets, pricing, funnel and serial settlement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront import schemas
from storefront.operators import purchases as P
from storefront.operators.reports import version_changes
from storefront.sources import versions
from storefront.sources.tables import Shop, load_log, load_shop
from storefront.streaming.common import new_state_root


def _requests(spark, source):
    return load_log(spark, source, "purchase_requests")


def normalize_baskets(spark: SparkSession, source: str) -> DataFrame:
    return P.normalize_baskets(_requests(spark, source))


def unknown_games(spark: SparkSession, source: str) -> DataFrame:
    return P.unknown_games(_requests(spark, source), load_shop(spark, source).games)


def already_owned(spark: SparkSession, source: str) -> DataFrame:
    return P.already_owned(_requests(spark, source), load_shop(spark, source).order_items)


def basket_totals(spark: SparkSession, source: str) -> DataFrame:
    return P.basket_totals(_requests(spark, source), load_shop(spark, source).games)


def ledger_note(spark: SparkSession, source: str) -> DataFrame:
    return P.ledger_notes(_requests(spark, source))


def shop_time(spark: SparkSession, source: str) -> DataFrame:
    return P.request_times(_requests(spark, source))


def price_purchase_requests(spark: SparkSession, source: str) -> DataFrame:
    return P.price_purchase_requests(_requests(spark, source), load_shop(spark, source)).drop("ts")


def purchase_funnel(spark: SparkSession, source: str) -> DataFrame:
    return P.purchase_funnel(_requests(spark, source), load_shop(spark, source))


def settle_purchase_requests(spark: SparkSession, source: str) -> DataFrame:
    out = P.settle_purchase_requests(_requests(spark, source), load_shop(spark, source))
    return out.select("seq", "reason", "total_paid", "balance_after")


def published_shop(spark: SparkSession, root: str, version: int) -> Shop:
    """All shop tables as of a committed version under ``root``."""
    return Shop.of(spark, **{
        name: spark.read.schema(schemas.ALL_TABLES[name]).parquet(*versions.table_folders(spark, root, version, name))
        for name in schemas.STATE_TABLES
    })


def publish_settlement(spark: SparkSession, requests: DataFrame, start: Shop, root: str, version: int) -> Shop:
    """Settle ``requests`` on the version before, or on ``start``, and publish the result as ``version`` under ``root``.

    The first version has all tables. Later ones have those that change, and
    only the new rows of orders, items and ledger. Returns the shop as read
    back. A version that is committed already is only read, so a restarted job
    applies no request twice.
    """
    if versions.committed_attempt(spark, root, version) is None:
        shop = published_shop(spark, root, version - 1) if version else start
        outcomes = P.settle_purchase_requests(requests, shop).checkpoint()
        results = {"outcomes": outcomes.select("seq", "reason", "total_paid", "balance_after")}
        if version:
            changed, added = P.settlement_changes(shop, outcomes)
            versions.publish(spark, {**changed, **added, **results}, root, version, continues=dict.fromkeys(("games", *added), version - 1))
        else:
            versions.publish(spark, P.settlement_tables(shop, outcomes) | results, root, version)
    return published_shop(spark, root, version)


def settle_in_batches(spark: SparkSession, requests: DataFrame, shop: Shop, root: str, batches: int = 2) -> Shop:
    """Settle ``requests`` in consecutive ranges of ``seq``, each on the version that the one before it published."""
    low, high = (seq or 0 for seq in requests.agg(F.min("seq"), F.max("seq")).first())
    step = (high - low) // batches + 1
    for number in range(batches):
        first = low + number * step
        settled = publish_settlement(spark, requests.where(F.col("seq").between(first, first + step - 1)), shop, root, number)
    return settled


def settle_then_publish(spark: SparkSession, source: str) -> DataFrame:
    """What settling all purchase requests in two published batches changes in each shop table."""
    shop = load_shop(spark, source)
    settled = settle_in_batches(spark, _requests(spark, source), shop, new_state_root(spark, "settled-batches"))
    return version_changes(shop, settled)


NORMALIZE_BASKETS_SQL = P.NORMALIZE_BASKETS_SQL
UNKNOWN_GAMES_SQL = P.UNKNOWN_GAMES_SQL
ALREADY_OWNED_SQL = P.ALREADY_OWNED_SQL
BASKET_TOTALS_SQL = P.BASKET_TOTALS_SQL
SHOP_TIME_SQL = P.SHOP_TIME_SQL
LEDGER_NOTE_SQL = P.LEDGER_NOTE_SQL
