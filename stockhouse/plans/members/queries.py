"""Profile loads and member reports."""

from pyspark.sql import DataFrame, SparkSession

from stockhouse.analytics import members
from stockhouse.functions.times import parse_utc
from stockhouse.jobs.user_history import load_user_history
from stockhouse.operators.daily import DailySnapshotSchedule
from stockhouse.plans.dates import HISTORY_START, LAST_DAY, PROFILES_DUE
from stockhouse.sources.warehouse import Warehouse, read_table, read_tables
from stockhouse.streaming.catalog import STREAMS
from stockhouse.streaming.profiles import poll_uploads


def profile_cursor_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cursor windows of the profile loads triggered by hourly polling."""
    return members.cursor_windows(read_table(spark, data_dir, "stg_userprofile"))


def missed_profile_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that hourly polling never loads."""
    return members.find_missed_uploads(read_table(spark, data_dir, "stg_userprofile"))


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize loyalty tier transitions by week."""
    return members.tier_transitions(read_table(spark, data_dir, "stg_userprofile"))


def daily_tier_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members per tier at the start of each day in the history."""
    return members.tier_membership(
        read_table(spark, data_dir, "dim_user_history"),
        DailySnapshotSchedule(HISTORY_START, LAST_DAY),
    )


def member_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that likely belong to the same person (identity resolution)."""
    return members.group_accounts_by_identity(
        *read_tables(spark, data_dir, "stg_userprofile", "dim_user_history")
    )
