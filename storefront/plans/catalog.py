"""Catalog jobs: listings, search, category cleaning and admin maintenance."""

import json

from pyspark.sql import DataFrame, SparkSession

from storefront.functions.clock import shop_now
from storefront.operators import catalog as G
from storefront.plans import defaults as D
from storefront.plans.publishing import published
from storefront.sources.tables import load_log, read_table


def _games(spark, source):
    return read_table(spark, source, "games")


def _admin(spark, source):
    return load_log(spark, source, "admin_commands")


def list_games(spark: SparkSession, source: str) -> DataFrame:
    return G.list_games(_games(spark, source), D.BASE_URL)


def search_games(spark: SparkSession, source: str) -> DataFrame:
    return G.search_games(_games(spark, source), D.GAME_SEARCH_TITLE, D.GAME_SEARCH_CATEGORIES)


def catalog_duplicates(spark: SparkSession, source: str) -> DataFrame:
    return G.catalog_duplicates(_games(spark, source))


def split_categories(spark: SparkSession, source: str) -> DataFrame:
    return G.split_category_column(_games(spark, source))


def canonical_categories(spark: SparkSession, source: str) -> DataFrame:
    return G.canonical_category_column(_games(spark, source))


def parse_categories(spark: SparkSession, source: str) -> DataFrame:
    return G.parsed_command_categories(_admin(spark, source))


def validate_games(spark: SparkSession, source: str) -> DataFrame:
    return G.validate_games(_admin(spark, source))


def game_conflicts(spark: SparkSession, source: str) -> DataFrame:
    return G.game_conflicts(_admin(spark, source), _games(spark, source))


def ingest_game_submissions(spark: SparkSession, source: str) -> DataFrame:
    """Judge the submitted games; publishes the catalog with the accepted ones."""
    games = _games(spark, source)
    return published(
        spark, "game-submissions", lambda: G.ingest_game_submissions(_admin(spark, source), games),
        lambda outcomes: {"games": G.append_games(games, outcomes)},
    ).select("seq", "reason", "title", "price", "category_name", "description", "release_date")


def patch_games(spark: SparkSession, source: str) -> DataFrame:
    """Judge the changes to games; publishes the changed catalog."""
    games = _games(spark, source)
    return published(
        spark, "game-patches", lambda: G.patch_games(_admin(spark, source), games),
        lambda outcomes: {"games": G.apply_game_patches(games, outcomes, shop_now())},
    ).select("seq", "game_id", "reason", "title", "price", "category_name", "description", "release_date")


def delete_games(spark: SparkSession, source: str) -> DataFrame:
    """Judge the deletes of games; publishes the catalog without the deleted ones."""
    games = _games(spark, source)
    return published(
        spark, "game-deletes", lambda: G.delete_games(_admin(spark, source), games),
        lambda outcomes: {"games": G.drop_deleted(games, outcomes)},
    )


def image_manifest(spark: SparkSession, source: str) -> DataFrame:
    return G.image_manifest(load_log(spark, source, "image_uploads"))


LIST_GAMES_SQL = G.list_games_sql(D.BASE_URL)
SPLIT_CATEGORIES_SQL = G.SPLIT_CATEGORIES_SQL
IMAGE_MANIFEST_SQL = G.IMAGE_MANIFEST_SQL


def asset_url(spark: SparkSession, source: str) -> DataFrame:
    return G.asset_urls(_games(spark, source), read_table(spark, source, "users"), D.BASE_URL)


ASSET_URL_SQL = G.asset_urls_sql(D.BASE_URL)
SEARCH_GAMES_SQL = G.search_games_sql(D.GAME_SEARCH_TITLE, json.loads(D.GAME_SEARCH_CATEGORIES))
