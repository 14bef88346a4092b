"""What happens to user accounts across hosts: logins from new addresses, lockouts and their causes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scalars import micros
from .rolling import US

LOCKOUTS = ["EventID_4740", "pam_tally"]
ACCOUNT_CHANGES = ["useradd", "userdel", "usermod"]


def address(col: str = "src_ip") -> Column:
    """The address, null where the feed has none (empty or ``-``)."""
    return F.when(~F.col(col).isin("", "-"), F.col(col))


def new_source_for_user(events: DataFrame) -> DataFrame:
    """Each user's addresses with the day of the first successful login from there.

    ``known_addresses`` counts the addresses the user had logged in from before.
    It adds up earlier days and ranks within the day, so an account that logs in
    from very many addresses is spread over tasks by day.
    """
    logins = events.select(F.lower("user").alias("user"), address().alias("src_ip"), "timestamp",
                           F.to_date("timestamp").alias("day"), "event_type").filter(
        (F.col("event_type") == "auth_success") & (F.col("user") != "") & F.col("src_ip").isNotNull()
        & F.col("timestamp").isNotNull())
    daily = logins.groupBy("user", "src_ip", "day").agg(
        F.min("timestamp").alias("first_login"), F.count("*").alias("logins"))
    first = daily.groupBy("user", "src_ip").agg(F.min(F.struct("day", "first_login", "logins")).alias("_f")) \
        .select("user", "src_ip", "_f.*")
    before = Window.partitionBy("user").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = first.groupBy("user", "day").agg(F.count("*").alias("_new")).select(
        "user", "day", F.coalesce(F.sum("_new").over(before), F.lit(0)).alias("_known"))
    same_day = F.rank().over(Window.partitionBy("user", "day").orderBy("first_login")) - 1
    return first.withColumn("_earlier", same_day).join(days, ["user", "day"]).select(
        "day", "user", "src_ip", "first_login", "logins", (F.col("_known") + F.col("_earlier")).alias("known_addresses"))


def account_lockout_chains(events: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """For each lockout, the addresses whose failed logins led to it.

    A failure counts towards the first lockout of its account at the same time or
    later, if less than ``window_seconds`` lie between. Time is cut into stretches
    of that length: the lockout is in the failure's own stretch or opens the next
    one, so no task has to hold all failures of an account.
    """
    span = window_seconds * US
    user = F.when(F.col("source") == "windows", F.lower("user")).otherwise(F.col("user"))
    locks = F.col("raw_event_type").isin(LOCKOUTS)
    rows = events.filter((F.col("user") != "") & F.col("timestamp").isNotNull()
                         & (locks | (F.col("event_type") == "auth_failure"))).select(
        "id", "timestamp", "source", user.alias("user"), address().alias("src_ip"),
        (F.col("event_type") == "auth_failure").alias("_failed"), micros(F.col("timestamp")).alias("_us"),
        F.when(locks, F.struct(micros(F.col("timestamp")).alias("us"), "id")).alias("_lock")) \
        .withColumn("_stretch", F.floor(F.col("_us") / F.lit(span)).cast("bigint"))
    account = ["source", "user", "_stretch"]
    onwards = Window.partitionBy(*account).orderBy(F.desc("_us")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    following = rows.filter(F.col("_lock").isNotNull()).groupBy(*account).agg(F.min("_lock").alias("_next")) \
        .withColumn("_stretch", F.col("_stretch") - 1)
    led = (rows.withColumn("_here", F.min("_lock").over(onwards)).filter("_failed")
           .join(following, account, "left").withColumn("_to", F.coalesce("_here", "_next"))
           .filter(F.col("_to.us") - F.col("_us") < span)
           .groupBy(F.col("_to.id").alias("lockout_id"), "src_ip")
           .agg(F.count("*").alias("failures"), F.min("timestamp").alias("first_failure"),
                F.max("timestamp").alias("last_failure")))
    lockouts = rows.filter(F.col("_lock").isNotNull()).select(
        F.col("id").alias("lockout_id"), F.col("timestamp").alias("lockout_time"), "source", "user")
    return lockouts.join(led, "lockout_id", "left").select(
        "lockout_id", "lockout_time", "source", "user", "src_ip",
        F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"), "first_failure", "last_failure")


def trace_compromised_logins(lines: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Privileged operations and account changes that follow a suspected break-in login on the same host.

    ``lines`` are classified auth-log lines with ``is_privilege_op``, ``prior_failures`` and
    ``success_after_fail``; a login is suspected where the latter holds. Privileged operations count
    if the login's user did them, account changes whoever did. Each action belongs to the latest
    suspected login of at most ``window_seconds`` before it (of equal times the smallest line id).

    An as-of join without a join: logins and actions are read in order of time. Time is cut into stretches of
    at least the window, and logins are read again in the next stretch, so a task has one host's stretch at most.
    """
    change = F.col("kind").isin(ACCOUNT_CHANGES)
    login, us = F.col("success_after_fail"), micros(F.col("timestamp"))
    seen = lines.filter(F.col("host").isNotNull() & F.col("timestamp").isNotNull() & (login | F.col("is_privilege_op") | change))
    stretch = F.floor(us / F.lit(max(window_seconds, 3600) * US))
    # A login is looked for among its user's operations and among all account changes of the host.
    of_user, of_host = F.struct(F.lit(True).alias("named"), "user"), F.struct(F.lit(False).alias("named"), F.lit(None).cast("string").alias("user"))
    places = F.when(login, F.array(
        *[F.struct(who.alias("who"), at.alias("stretch")) for who in (of_user, of_host) for at in (stretch, stretch + 1)])).otherwise(
        F.array(F.struct(F.when(change, of_host).otherwise(of_user).alias("who"), stretch.alias("stretch"))))
    rows = seen.select("line_id", "timestamp", us.alias("us"), "host", "kind", "command", login.alias("is_login"), F.when(login, F.struct(
        F.col("line_id").alias("login_id"), F.col("timestamp").alias("login_time"), "user", "ip", "prior_failures")).alias("login"),
        F.explode(places).alias("place")).filter("not place.who.named or place.who.user is not null")
    # Logins come before actions of the same time, and of such logins the one with the smallest id comes last.
    upto = Window.partitionBy("host", "place").orderBy("us", F.desc("is_login"), F.when(F.col("is_login"), -F.col("line_id"))).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("latest", F.last("login", ignorenulls=True).over(upto)).filter(
        ~F.col("is_login") & (F.col("us") - micros(F.col("latest.login_time")) <= window_seconds * US))
    return found.select(F.col("line_id").alias("action_id"), F.col("timestamp").alias("action_time"), "kind", "command",
                        "latest.login_id", "latest.login_time", "host", "latest.user", "latest.ip", "latest.prior_failures")
