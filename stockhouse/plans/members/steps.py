"""Step-by-step dry run of the pending profile load. Nothing is persisted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockhouse.functions.run_keys import cursor_text
from stockhouse.functions.times import parse_utc
from stockhouse.jobs import user_history
from stockhouse.operators.changes import INSERTED, with_action
from stockhouse.plans.dates import PROFILES_DUE
from stockhouse.plans.display import with_end_as_text
from stockhouse.sources.warehouse import read_table, read_tables
from stockhouse.streaming.profiles import summarize_pending_uploads

_AFTER, _UNTIL = map(parse_utc, PROFILES_DUE)


def format_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each upload timestamp as a cursor string for comparison with a stored cursor."""
    uploads = read_table(spark, data_dir, "stg_userprofile")
    return uploads.select(
        "user_id", "upload_date", cursor_text(F.col("upload_date")).alias("cursor_text")
    )


def agg_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of uploads past the cursor and the cursor value after loading them all."""
    return summarize_pending_uploads(
        read_table(spark, data_dir, "stg_userprofile"), _AFTER
    )


def filter_time_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploads in the load window."""
    return user_history.uploads_between(
        read_table(spark, data_dir, "stg_userprofile"), _AFTER, _UNTIL
    )


def agg_first_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's earliest upload in the load window."""
    return user_history.first_uploads(filter_time_window(spark, data_dir))


def join_update_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user history after expiring versions superseded by uploads in the load window."""
    history = read_table(spark, data_dir, "dim_user_history")
    return with_end_as_text(
        user_history.close_superseded_versions(
            history, filter_time_window(spark, data_dir)
        )
    )


def window_next_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload in the load window with the timestamp of the same user's next upload."""
    return user_history.build_upload_versions(
        filter_time_window(spark, data_dir)
    ).select(
        "user_id",
        F.col("start_date").alias("upload_date"),
        F.when(~F.col("is_current"), F.col("end_date")).alias("next_upload"),
    )


def validity_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the uploads in the load window to SCD2 versions with contiguous validity intervals."""
    return with_end_as_text(
        user_history.build_upload_versions(filter_time_window(spark, data_dir))
    )


def anti_join_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions from the load window that are not yet in the history."""
    uploads, history = read_tables(
        spark, data_dir, "stg_userprofile", "dim_user_history"
    )
    return with_end_as_text(
        user_history.find_unloaded_versions(uploads, history, _AFTER, _UNTIL)
    )


def scd2_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the user SCD2 merge, tagging each row as kept, closed or inserted."""
    return join_update_expire(spark, data_dir).unionByName(
        with_action(anti_join_loaded(spark, data_dir), INSERTED)
    )
