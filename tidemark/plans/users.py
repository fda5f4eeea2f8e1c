"""Jobs over a user table export: lookups, filters, rule checks and round trips.

The table declares ``id`` as primary key and ``username``/``email`` as unique,
not null and at most 80/120 characters; the export breaks each declaration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json import reshape_to_json
from tidemark.operators.aggregates import groups_having
from tidemark.operators.ordering import global_position
from tidemark.operators.relational import (constraint_violations, filter_prefix, semi_join_subquery,
                                           split_by_modulus)
from tidemark.sources.files import csv_round_trip
from tidemark.sources.tables import read_table
from tidemark.session import scratch_path

# Default lookup values: a user name and mail address, a bound, a key and a prefix.
DEFAULT_NAME = "john"
DEFAULT_MAIL = "john@example.com"
DEFAULT_BOUND = 10
DEFAULT_KEY = 1
DEFAULT_PREFIX = "j"
USERNAME_MAX = 80
EMAIL_MAX = 120


def _users(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "user_accounts").select("id", "username", "email")


def user_filter_or(spark: SparkSession, base: str, name: str = DEFAULT_NAME, mail: str = DEFAULT_MAIL) -> DataFrame:
    """Users with exactly this username or exactly this email."""
    return _users(spark, base).where((F.col("username") == name) | (F.col("email") == mail))


def user_id_above(spark: SparkSession, base: str, bound: int = DEFAULT_BOUND) -> DataFrame:
    """Users whose id is greater than ``bound`` (pushed down to the scan)."""
    return _users(spark, base).where(F.col("id") > bound)


def user_key_lookup(spark: SparkSession, base: str, key: int = DEFAULT_KEY) -> DataFrame:
    """All rows carrying id ``key`` (pushed down to the scan)."""
    return _users(spark, base).where(F.col("id") == key)


def user_prefix_search(spark: SparkSession, base: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Users whose username starts with ``prefix``, ignoring ASCII letter case only."""
    return filter_prefix(_users(spark, base), "username", prefix, ignore_ascii_case=True)


def user_subquery_filter(spark: SparkSession, base: str, name: str = DEFAULT_NAME) -> DataFrame:
    """Users whose id is among the ids of users named ``name`` (a semi join)."""
    users = _users(spark, base)
    return semi_join_subquery(users, users.where(F.col("username") == name), ["id"])


def user_id_parity(spark: SparkSession, base: str) -> DataFrame:
    """Every user labelled 'even' or 'odd' by id."""
    return split_by_modulus(_users(spark, base), "id", 2)


def user_sort(spark: SparkSession, base: str) -> DataFrame:
    """Users positioned by email (nulls last), then id descending, then username (nulls last)."""
    order = [F.asc_nulls_last("email"), F.desc_nulls_last("id"), F.asc_nulls_last("username")]
    return global_position(_users(spark, base), order).select("position", "id", "username", "email")


def repeated_usernames(spark: SparkSession, base: str) -> DataFrame:
    """Non-null usernames held by more than one row, with their row counts."""
    return groups_having(_users(spark, base).where(F.col("username").isNotNull()), ["username"], 2, "row_count")


def user_constraint_report(spark: SparkSession, base: str) -> DataFrame:
    """Every (row, broken rule) for the declared key, unique, not-null and length rules."""
    users = _users(spark, base)
    report = constraint_violations(users, "id", ["username", "email"], ["username", "email"],
                                   {"username": USERNAME_MAX, "email": EMAIL_MAX})
    return report


def user_csv_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Users written as CSV with a header and read back with the declared schema."""
    return csv_round_trip(_users(spark, base), scratch_path(spark, "user-csv"),
                          "id bigint, username string, email string")


def json_reshape_records(spark: SparkSession, base: str) -> DataFrame:
    """Each user as a JSON payload with keys id, user-name and e-mail, all values as strings."""
    users = _users(spark, base)
    return users.select("id", reshape_to_json({"id": "id", "user-name": "username", "e-mail": "email"})
                        .alias("payload"))


USER_FILTER_OR_SQL = ("SELECT id, username, email FROM user_accounts "
                      "WHERE username = 'john' OR email = 'john@example.com'")
USER_ID_ABOVE_SQL = "SELECT id, username, email FROM user_accounts WHERE id > 10"
USER_KEY_LOOKUP_SQL = "SELECT id, username, email FROM user_accounts WHERE id = 1"
USER_PREFIX_SEARCH_SQL = ("SELECT id, username, email FROM user_accounts WHERE "
                          "starts_with(translate(username, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', "
                          "'abcdefghijklmnopqrstuvwxyz'), 'j')")
USER_SUBQUERY_FILTER_SQL = ("SELECT id, username, email FROM user_accounts WHERE id IN "
                            "(SELECT id FROM user_accounts WHERE username = 'john')")
USER_ID_PARITY_SQL = ("SELECT id, username, email, CASE WHEN ((id % 2) + 2) % 2 = 0 THEN 'even' ELSE 'odd' END "
                      "AS parity FROM user_accounts")
USER_SORT_SQL = ("SELECT row_number() OVER (ORDER BY email ASC NULLS LAST, id DESC NULLS LAST, "
                 "username ASC NULLS LAST) AS position, id, username, email FROM user_accounts")
REPEATED_USERNAMES_SQL = ("SELECT username, count(*) AS row_count FROM user_accounts WHERE username IS NOT NULL "
                          "GROUP BY username HAVING count(*) > 1")
USER_CONSTRAINT_REPORT_SQL = """
WITH u AS (SELECT *, count(*) OVER (PARTITION BY id) AS nid,
                  count(*) OVER (PARTITION BY username) AS nu,
                  count(*) OVER (PARTITION BY email) AS ne FROM user_accounts),
r AS (
  SELECT id, username, email, unnest([
    CASE WHEN id IS NOT NULL AND nid > 1 THEN 'id_repeated' END,
    CASE WHEN username IS NOT NULL AND nu > 1 THEN 'username_repeated' END,
    CASE WHEN email IS NOT NULL AND ne > 1 THEN 'email_repeated' END,
    CASE WHEN username IS NULL THEN 'username_null' END,
    CASE WHEN email IS NULL THEN 'email_null' END,
    CASE WHEN length(username) > 80 THEN 'username_too_long' END,
    CASE WHEN length(email) > 120 THEN 'email_too_long' END]) AS rule FROM u)
SELECT * FROM r WHERE rule IS NOT NULL
"""
USER_CSV_ROUNDTRIP_SQL = "SELECT id, username, email FROM user_accounts"
JSON_RESHAPE_RECORDS_SQL = ("SELECT id, json_object('id', id::VARCHAR, 'user-name', username, 'e-mail', email)::VARCHAR "
                            "AS payload FROM user_accounts")
