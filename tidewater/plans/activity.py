"""Jobs over the user activity and purchase logs: records and the window join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.formatting import epoch_datetime_text, epoch_days, text_or_null
from tidewater.functions.records import purchase_record, user_action_record
from tidewater.operators.joins import tumbling_window_join, window_totals
from tidewater.operators.windows import session_totals
from tidewater.functions.parsing import PURCHASE, USER_ACTION
from tidewater.plans.common import parsed_lines_sql, purchases, sql_floor_to, user_actions

# The join window as the activity job runs it: "10 seconds" applied to
# second-valued timestamps, i.e. 10,000 seconds.
JOIN_WINDOW_SECONDS = 10_000
# The window the job was written to have.
TRUE_TEN_SECONDS = 10
JOIN_WATERMARK = "1000 seconds"


def render_user_action_records(spark: SparkSession, base: str) -> DataFrame:
    return user_actions(spark, base).select("line_id", user_action_record().alias("record"))


def render_purchase_records(spark: SparkSession, base: str) -> DataFrame:
    return purchases(spark, base).select("line_id", purchase_record().alias("record"))


def spend_message(name: str, amount: str, seconds: str):
    """``{name} spent USD{amount} at {yyyy-MM-dd HH:mm:ss}.``"""
    return F.concat(
        text_or_null(F.col(name)), F.lit(" spent USD"), text_or_null(F.col(amount)), F.lit(" at "),
        epoch_datetime_text(F.col(seconds)), F.lit("."),
    )


def action_purchase_pairs(actions: DataFrame, buys: DataFrame, size_seconds: int) -> DataFrame:
    """Every (action, purchase) pair of one user inside one tumbling window, with its message."""
    a = actions.where("valid").select("line_id", "timestamp", "userid", "name")
    p = buys.where("valid").select("line_id", "timestamp", "userid", "amount")
    joined = tumbling_window_join(a, p, "userid", "timestamp", "timestamp", size_seconds, JOIN_WATERMARK)
    return joined.select(
        F.col("l_line_id").alias("action_line_id"),
        F.col("r_line_id").alias("purchase_line_id"),
        "userid",
        F.col("window_start").cast("bigint").alias("window_start"),
        spend_message("l_name", "r_amount", "r_timestamp").alias("message"),
    )


def action_purchase_window_join(spark: SparkSession, base: str, size_seconds: int = JOIN_WINDOW_SECONDS) -> DataFrame:
    """Who spent how much when: actions joined with purchases of the same user and window."""
    return action_purchase_pairs(user_actions(spark, base), purchases(spark, base), size_seconds)


def action_purchase_join_10s(spark: SparkSession, base: str) -> DataFrame:
    """The action-purchase join with true ten-second windows."""
    return action_purchase_window_join(spark, base, TRUE_TEN_SECONDS)


def user_spend_per_window(spark: SparkSession, base: str, size_seconds: int = JOIN_WINDOW_SECONDS) -> DataFrame:
    """Per user and join window with both an action and a purchase: counts and total spent."""
    a = user_actions(spark, base).where("valid").select("timestamp", "userid")
    p = purchases(spark, base).where("valid").select("timestamp", "userid", "amount")
    totals = window_totals(a, p, "userid", "timestamp", "timestamp", size_seconds, "amount")
    return totals.select(
        "userid",
        "window_start",
        F.col("left_rows").alias("actions"),
        F.col("right_rows").alias("purchases"),
        F.col("right_total").alias("spent"),
    )


# The same jobs in SQL over views named after the tables, for cross-checks.
_ACTIONS_SQL = parsed_lines_sql("action_lines", USER_ACTION)
_PURCHASES_SQL = parsed_lines_sql("purchase_lines", PURCHASE)


def _window_join_sql(size: int) -> str:
    a_start = sql_floor_to("a.timestamp", size)
    p_start = sql_floor_to("p.timestamp", size)
    return (
        f"SELECT a.line_id AS action_line_id, p.line_id AS purchase_line_id, a.userid, {a_start} AS window_start, "
        "a.name || ' spent USD' || p.amount::VARCHAR || ' at ' || "
        "strftime(make_timestamp(p.timestamp * 1000000), '%Y-%m-%d %H:%M:%S') || '.' AS message "
        f"FROM ({_ACTIONS_SQL}) a JOIN ({_PURCHASES_SQL}) p ON a.userid = p.userid AND {a_start} = {p_start} "
        "WHERE a.valid AND p.valid"
    )


ACTION_PURCHASE_WINDOW_JOIN_SQL = _window_join_sql(JOIN_WINDOW_SECONDS)
ACTION_PURCHASE_JOIN_10S_SQL = _window_join_sql(TRUE_TEN_SECONDS)
USER_SPEND_PER_WINDOW_SQL = (
    f"WITH a AS (SELECT userid, {sql_floor_to('timestamp', JOIN_WINDOW_SECONDS)} AS window_start, count(*) AS actions "
    f"FROM ({_ACTIONS_SQL}) x WHERE valid GROUP BY ALL), "
    f"p AS (SELECT userid, {sql_floor_to('timestamp', JOIN_WINDOW_SECONDS)} AS window_start, count(*) AS purchases, "
    f"sum(amount)::BIGINT AS spent FROM ({_PURCHASES_SQL}) y WHERE valid GROUP BY ALL) "
    "SELECT a.userid, a.window_start, a.actions, p.purchases, p.spent FROM a JOIN p USING (userid, window_start)"
)


def user_sessions(spark: SparkSession, base: str, gap: int = 10_000) -> DataFrame:
    """Both logs of each user cut into sessions at pauses of more than ``gap`` seconds, with counts and spending."""
    did = user_actions(spark, base).where("valid").select("userid", "timestamp", F.lit(1).alias("action"), F.lit(0).alias("purchase"), F.lit(0).alias("amount"))
    bought = purchases(spark, base).where("valid").select("userid", "timestamp", F.lit(0).alias("action"), F.lit(1).alias("purchase"), "amount")
    sums = {"actions": F.col("action"), "purchases": F.col("purchase"), "spent": F.col("amount")}
    return session_totals(did.unionByName(bought), "userid", "timestamp", gap, sums)


USER_SESSIONS_SQL = (
    "WITH e AS (SELECT userid, timestamp, 1 AS a, 0 AS p, 0 AS amount "
    f"FROM ({parsed_lines_sql('action_lines', USER_ACTION)}) x WHERE valid UNION ALL "
    f"SELECT userid, timestamp, 0, 1, amount FROM ({parsed_lines_sql('purchase_lines', PURCHASE)}) y WHERE valid), "
    "g AS (SELECT *, timestamp::HUGEINT - lag(timestamp) OVER (PARTITION BY userid ORDER BY timestamp) > 10000 AS starts FROM e), "
    "s AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY userid ORDER BY timestamp) AS session FROM g) "
    "SELECT userid, min(timestamp) AS session_start, max(timestamp) AS session_end, sum(a)::BIGINT AS actions, "
    "sum(p)::BIGINT AS purchases, sum(amount)::BIGINT AS spent FROM s GROUP BY userid, session"
)


def registration_retention(spark: SparkSession, base: str) -> DataFrame:
    """Of the users who registered on a day, how many did or bought something on each later day.

    A user belongs to the day of their first registration.  Each user counts
    once a day, so repeated lines change nothing and are dropped before the join.
    """
    day = epoch_days(F.col("timestamp")).alias("day")
    did = user_actions(spark, base).where("valid")
    registered = did.where(F.lower("action") == "register").groupBy("userid").agg(F.min(day).alias("cohort_day"))
    bought = purchases(spark, base).where("valid")
    active = did.select("userid", day).unionByName(bought.select("userid", day)).distinct().join(registered, "userid")
    since = (F.col("day") - F.col("cohort_day")).alias("days_since")
    active = active.where("day >= cohort_day").groupBy("cohort_day", since).agg(F.count(F.lit(1)).alias("active"))
    users = registered.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("users"))
    return active.join(users, "cohort_day").select("cohort_day", "days_since", "users", "active")


REGISTRATION_RETENTION_SQL = (
    f"WITH a AS (SELECT * FROM ({parsed_lines_sql('action_lines', USER_ACTION)}) x WHERE valid), "
    "d AS (SELECT userid, floor(timestamp / 86400.0)::BIGINT AS day FROM a UNION "
    f"SELECT userid, floor(timestamp / 86400.0)::BIGINT FROM ({parsed_lines_sql('purchase_lines', PURCHASE)}) y WHERE valid), "
    "c AS (SELECT userid, min(floor(timestamp / 86400.0)::BIGINT) AS cohort_day FROM a WHERE lower(action) = 'register' GROUP BY userid) "
    "SELECT cohort_day, day - cohort_day AS days_since, (SELECT count(*) FROM c o WHERE o.cohort_day = c.cohort_day) AS users, "
    "count(*) AS active FROM c JOIN d USING (userid) WHERE day >= cohort_day GROUP BY cohort_day, day"
)
