"""Per-customer JSON document jobs: carts, wallet statements and game libraries.

Each job returns the documents as a DataFrame (one row per user, nested
arrays of structs); ``write_*`` functions write them as JSON documents, one
per user, into a new folder.
"""

from pyspark.sql import DataFrame, SparkSession

from storefront.operators import carts as C
from storefront.operators import sales
from storefront.operators import wallet as W
from storefront.sources.exports import write_json_documents
from storefront.sources.tables import load_shop


def export_customer_carts(spark: SparkSession, source: str) -> DataFrame:
    shop = load_shop(spark, source)
    return C.cart_documents(shop.cart_items, shop.games)


def export_customer_statements(spark: SparkSession, source: str) -> DataFrame:
    shop = load_shop(spark, source)
    return W.statement_documents(shop.users, shop.wallet_ledger)


def export_customer_libraries(spark: SparkSession, source: str) -> DataFrame:
    return sales.library_documents(load_shop(spark, source))


def write_customer_carts(spark: SparkSession, source: str, path: str) -> None:
    write_json_documents(export_customer_carts(spark, source), path)


def write_customer_statements(spark: SparkSession, source: str, path: str) -> None:
    write_json_documents(export_customer_statements(spark, source), path)


def write_customer_libraries(spark: SparkSession, source: str, path: str) -> None:
    write_json_documents(export_customer_libraries(spark, source), path)


EXPORT_CUSTOMER_CARTS_SQL = """
WITH l AS (SELECT c.id, c.user_id, g.id AS game_id, g.title, CAST(coalesce(g.price, 0) AS DECIMAL(18,2)) AS price,
                  CAST(coalesce(nullif(c.qty, 0), 1) AS INTEGER) AS qty
           FROM cart_items c JOIN games g ON g.id = c.game_id)
SELECT user_id, CAST(sum(price * qty) AS DECIMAL(18,2)) AS subtotal,
       list({'game_id': game_id, 'title': title, 'price': price, 'qty': qty} ORDER BY id DESC) AS lines
FROM l GROUP BY user_id
"""

EXPORT_CUSTOMER_STATEMENTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM wallet_ledger),
e AS (SELECT user_id, count(*) AS n,
             list({'id': id, 'type': type, 'amount': amount, 'balance_after': balance_after, 'note': note,
                   'created_at': created_at} ORDER BY created_at DESC, id DESC) AS entries
      FROM l GROUP BY user_id)
SELECT u.id AS user_id, u.username, u.email, u.wallet_balance AS balance, CAST(coalesce(e.n, 0) AS BIGINT) AS entry_count,
       coalesce(e.entries, []) AS entries
FROM users u LEFT JOIN e ON e.user_id = u.id
"""

EXPORT_CUSTOMER_LIBRARIES_SQL = """
WITH o AS (SELECT DISTINCT id, user_id, created_at FROM shop_orders),
w AS (SELECT o.user_id, i.game_id, max(o.created_at) AS purchased_at
      FROM order_items i JOIN o ON o.id = i.order_id GROUP BY 1, 2),
g AS (SELECT w.*, games.title FROM w JOIN games ON games.id = w.game_id)
SELECT user_id, CAST(count(*) AS BIGINT) AS game_count,
       list({'game_id': game_id, 'title': title, 'purchased_at': purchased_at} ORDER BY purchased_at DESC, game_id DESC) AS games
FROM g GROUP BY user_id
"""
