"""Unique emails while later deliveries replace users.

When a delivery may bring a user again, the user's old email becomes free, so an email can
pass from one user to another over time. Whether a delivery's email is taken at its turn follows
from the latest loaded delivery before it that gave the email to someone, and from whether that
user was delivered again since. Only emails that two users have had can be taken, so only
those users are looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_users(users: DataFrame, positions: DataFrame) -> DataFrame:
    """The latest row of each user: id, name, email, batch_id. Deliveries without a position came first."""
    latest = users.join(positions, "batch_id", "left").groupBy("id")
    return latest.agg(F.max_by(F.struct("name", "email", "batch_id"), F.struct("pos", "batch_id")).alias("user")).select("id", "user.*")


def contested(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """All rows of users with an email that others have had too: batch_id, pos, id, email.

    ``delivered`` are the rows to decide on, with pos; ``stored`` the current users, which
    come before all of them.
    """
    columns = ["batch_id", "pos", "id", "email"]
    first = F.lit(None).cast(delivered.schema["pos"].dataType)
    rows = delivered.select(*columns).distinct().unionByName(stored.withColumn("pos", first).select(*columns))
    shared = rows.groupBy("email").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high")
    return rows.join(rows.join(shared, "email", "left_semi").select("id").distinct(), "id", "left_semi")


def _with_holder(rows: DataFrame, states: DataFrame) -> DataFrame:
    """Add who had each row's email before, and that user's next delivery; failed deliveries don't count."""
    rows = rows.join(states.select("batch_id", "state"), "batch_id", "left").withColumn("state", F.coalesce("state", F.lit("L")))
    counts = F.col("state") != "F"
    later = Window.partitionBy("id").orderBy("pos").rowsBetween(1, Window.unboundedFollowing)
    before = Window.partitionBy("email").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    following = F.first(F.when(counts, F.struct("pos", "state")), ignorenulls=True).over(later)
    rows = rows.withColumn("next", following)
    return rows.withColumn("holder", F.last(F.when(counts, F.struct("id", "state", "next")), ignorenulls=True).over(before))


_OTHER = "holder.state = 'L' and holder.id != id"


def email_states(rows: DataFrame, states: DataFrame) -> DataFrame:
    """For undecided deliveries: email_taken, and email_open while that depends on another undecided one."""
    found = _with_holder(rows, states).where("state = 'U'")
    taken = F.expr(f"{_OTHER} and (holder.next is null or holder.next.pos > pos)")
    unsure = F.expr(f"holder.state = 'U' or ({_OTHER} and holder.next.pos < pos and holder.next.state = 'U')")
    return found.groupBy("batch_id").agg(
        F.max(F.coalesce(taken, F.lit(False))).alias("email_taken"), F.max(F.coalesce(unsure, F.lit(False))).alias("email_open")
    )


def taken_emails(rows: DataFrame, states: DataFrame) -> DataFrame:
    """Violations of failed deliveries: emails that a user they don't bring had at their turn."""
    found = _with_holder(rows, states).where(f"state = 'F' and {_OTHER} and (holder.next is null or holder.next.pos > pos)")
    found = found.select("batch_id", "email", F.col("holder.id").alias("id")).join(rows.select("batch_id", "id"), ["batch_id", "id"], "left_anti")
    return found.select(
        "batch_id", F.lit("users").alias("table_name"), F.lit("email_unique").alias("constraint_name"),
        F.col("email").alias("row_key"), F.lit(2).cast("long").alias("n_rows"),
    )
