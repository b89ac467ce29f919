"""Explicit schemas of the shop tables and the raw command logs.

Tables are always read with these schemas and never inferred, so a file whose
columns drift fails loudly at scan time instead of silently changing types.
Money is DECIMAL(18,2); times are wall-clock TIMESTAMP_NTZ.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
TS = TimestampNTZType()


def _schema(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


USERS = _schema(
    ("id", LongType()),
    ("username", StringType()),
    ("email", StringType()),
    ("role", StringType()),
    ("wallet_balance", MONEY),
    ("avatar_url", StringType()),
    ("updated_at", TS),
)

GAMES = _schema(
    ("id", LongType()),
    ("title", StringType()),
    ("price", MONEY),
    ("category_name", StringType()),
    ("images", StringType()),
    ("description", StringType()),
    ("release_date", DateType()),
    ("created_at", TS),
    ("updated_at", TS),
)

ORDERS = _schema(
    ("id", LongType()),
    ("user_id", LongType()),
    ("total_before", MONEY),
    ("discount_code_id", LongType()),
    ("discount_amount", MONEY),
    ("total_paid", MONEY),
    ("created_at", TS),
)

ORDER_ITEMS = _schema(
    ("id", LongType()),
    ("order_id", LongType()),
    ("user_id", LongType()),
    ("game_id", LongType()),
    ("unit_price", MONEY),
)

WALLET_LEDGER = _schema(
    ("id", LongType()),
    ("user_id", LongType()),
    ("type", StringType()),
    ("amount", MONEY),
    ("balance_after", MONEY),
    ("note", StringType()),
    ("created_at", TS),
)

DISCOUNT_CODES = _schema(
    ("id", LongType()),
    ("code", StringType()),
    ("type", StringType()),
    ("value", MONEY),
    ("total_quota", IntegerType()),
    ("used_count", IntegerType()),
    ("per_user_limit", IntegerType()),
    ("is_active", BooleanType()),
    ("created_at", TS),
    ("updated_at", TS),
)

CART_ITEMS = _schema(
    ("id", LongType()),
    ("user_id", LongType()),
    ("game_id", LongType()),
    ("qty", IntegerType()),
)

PURCHASE_REQUESTS = _schema(
    ("seq", LongType()),
    ("ts", TS),
    ("user_id", LongType()),
    ("game_ids", ArrayType(StringType())),
    ("game_id", StringType()),
    ("coupon_code", StringType()),
)

SHOPPER_COMMANDS = _schema(
    ("seq", LongType()),
    ("ts", TS),
    ("action", StringType()),
    ("user_id", LongType()),
    ("game_id", LongType()),
    ("coupon_code", StringType()),
    ("amount", DoubleType()),
    ("note", StringType()),
)

ADMIN_COMMANDS = _schema(
    ("seq", LongType()),
    ("ts", TS),
    ("action", StringType()),
    ("game_id", LongType()),
    ("coupon_id", LongType()),
    ("title", StringType()),
    ("price", StringType()),
    ("categories", StringType()),
    ("image", StringType()),
    ("description", StringType()),
    ("release_date", StringType()),
    ("clear_description", BooleanType()),
    ("code", StringType()),
    ("coupon_type", StringType()),
    ("value", MONEY),
    ("total_quota", IntegerType()),
)

ACCOUNT_COMMANDS = _schema(
    ("seq", LongType()),
    ("ts", TS),
    ("action", StringType()),
    ("user_id", LongType()),
    ("username", StringType()),
    ("email", StringType()),
    ("avatar_url", StringType()),
)

CATALOG_FOLLOWUPS = _schema(
    ("seq", LongType()),
    ("ts", TS),
    ("action", StringType()),
    ("game_id", LongType()),
    ("added_seq", LongType()),
    ("title", StringType()),
    ("price", StringType()),
    ("categories", StringType()),
    ("image", StringType()),
    ("description", StringType()),
    ("release_date", StringType()),
    ("clear_description", BooleanType()),
)

ACCOUNT_FOLLOWUPS = _schema(
    ("seq", LongType()),
    ("ts", TS),
    ("action", StringType()),
    ("user_id", LongType()),
    ("added_seq", LongType()),
    ("username", StringType()),
    ("email", StringType()),
    ("avatar_url", StringType()),
)

IMAGE_UPLOADS = _schema(
    ("upload_id", LongType()),
    ("uploaded_at", TS),
    ("file_name", StringType()),
    ("mime", StringType()),
    ("size_bytes", LongType()),
)

CREDENTIALS = _schema(
    ("user_id", LongType()),
    ("password_hash", StringType()),
)

SIGN_INS = _schema(
    ("seq", LongType()),
    ("ts", TS),
    ("email", StringType()),
    ("password", StringType()),
)

# The seven state tables, in the order the shop bundle keeps them.
STATE_TABLES = {
    "users": USERS,
    "games": GAMES,
    "shop_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "wallet_ledger": WALLET_LEDGER,
    "discount_codes": DISCOUNT_CODES,
    "cart_items": CART_ITEMS,
}

# The raw command logs the batch jobs consume.
COMMAND_LOGS = {
    "purchase_requests": PURCHASE_REQUESTS,
    "shopper_commands": SHOPPER_COMMANDS,
    "admin_commands": ADMIN_COMMANDS,
    "account_commands": ACCOUNT_COMMANDS,
    "catalog_followups": CATALOG_FOLLOWUPS,
    "account_followups": ACCOUNT_FOLLOWUPS,
    "image_uploads": IMAGE_UPLOADS,
    "sign_ins": SIGN_INS,
}

ALL_TABLES = {**STATE_TABLES, **COMMAND_LOGS, "credentials": CREDENTIALS}
