"""Reports from the log of job changes: review times, backlog, dataset membership.

The log may hold a change several times and out of order.  A job stands in the
stage of its latest change, by time and then by the change's id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framelabels.functions.dates import as_date, utc_day
from framelabels.operators.jobs import ACCEPTANCE, KNOWN_STAGES


def changes_of_jobs(changes: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every change of the ``jobs`` (``job_id``, ``project_id``) once, however often it was delivered."""
    changes = changes.select("id", "job_id", "stage", "updated_date").dropDuplicates(["id"])
    return changes.join(jobs.select("job_id", "project_id"), "job_id")


def review_turnaround(changes: DataFrame) -> DataFrame:
    """Per project, jobs, accepted and sent-back jobs, and the median hours to acceptance.

    ``changes`` as from :func:`changes_of_jobs`; those to other than the known
    stages are passed over.  A job is sent back when a change to an earlier
    stage directly follows one to a later stage.
    """
    order = F.array_position(F.array(*map(F.lit, KNOWN_STAGES)), F.col("stage"))
    known = changes.where(F.col("stage").isin(*KNOWN_STAGES)).withColumn("progress", order)
    before = F.lag("progress").over(Window.partitionBy("job_id").orderBy("updated_date", "id"))
    accepted = F.when(F.col("stage") == ACCEPTANCE, F.col("updated_date"))
    jobs = (
        known.withColumn("sent_back", F.coalesce(F.col("progress") < before, F.lit(False)))
        .groupBy("project_id", "job_id")
        .agg(
            F.max("sent_back").alias("sent_back"),
            F.min("updated_date").alias("first"),
            F.min(accepted).alias("accepted"),
        )
    )
    hours = (F.unix_micros("accepted") - F.unix_micros("first")) / 3_600_000_000
    return jobs.groupBy("project_id").agg(
        F.count("*").alias("jobs"),
        F.count("accepted").alias("accepted_jobs"),
        F.count_if("sent_back").alias("sent_back_jobs"),
        F.median(hours).alias("median_hours"),
    )


def daily_standing(changes: DataFrame) -> DataFrame:
    """Each job's stage at the end of every UTC day on which it changed, and before that day.

    Returns ``job_id``, ``project_id``, ``day``, ``stage``, ``had_stage`` (false
    before a job's first change) and ``previous_stage``.
    """
    latest = F.max_by("stage", F.struct("updated_date", "id"))
    days = changes.groupBy("job_id", "project_id", utc_day(F.col("updated_date")).alias("day")).agg(latest.alias("stage"))
    by_day = Window.partitionBy("job_id").orderBy("day")
    return days.withColumns(
        {
            "had_stage": F.lag(F.lit(True), 1, False).over(by_day),
            "previous_stage": F.lag("stage").over(by_day),
        }
    )


def stage_backlog(changes: DataFrame) -> DataFrame:
    """Jobs standing in each stage at the end of every day, and those of them that entered it that day.

    Moves between stages are summed per day before days without moves are
    filled in, so the work grows with the changes and not with jobs times days.
    """
    standing = daily_standing(changes)
    last_day = standing.agg(F.max("day")).scalar()
    moved = standing.where(~F.col("had_stage") | ~F.col("stage").eqNullSafe(F.col("previous_stage")))
    into = F.struct("stage", F.lit(1).alias("step"), F.lit(1).alias("entered"))
    out_of = F.struct(F.col("previous_stage").alias("stage"), F.lit(-1).alias("step"), F.lit(0).alias("entered"))
    moves = moved.select(
        "day", "project_id", F.explode(F.when(F.col("had_stage"), F.array(into, out_of)).otherwise(F.array(into))).alias("m")
    )
    totals = moves.groupBy("day", "project_id", "m.stage").agg(F.sum("m.step").alias("step"), F.sum("m.entered").alias("entered"))
    by_day = Window.partitionBy("project_id", "stage").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last_day)
    held = totals.withColumns({"jobs": F.sum("step").over(by_day), "until": until}).where("jobs > 0")
    filled = held.withColumn("on", F.explode(F.sequence("day", "until")))
    return filled.select(
        F.col("on").alias("day"), "project_id", "stage", "jobs",
        F.when(F.col("on") == F.col("day"), F.col("entered")).otherwise(0).cast("long").alias("entered"),
    )


def dataset_changes(changes: DataFrame) -> DataFrame:
    """Per day, the jobs that entered, left or were revised in the accepted dataset.

    Returns ``day``, ``job_id`` and ``action``: ``add``, ``remove`` or ``replace``.
    """
    now = F.coalesce(F.col("stage") == ACCEPTANCE, F.lit(False))
    before = F.coalesce(F.col("previous_stage") == ACCEPTANCE, F.lit(False))
    action = F.when(now & before, "replace").when(now, "add").when(before, "remove")
    return daily_standing(changes).select("day", "job_id", action.alias("action")).where("action is not null")


def dataset_periods(changes: DataFrame) -> DataFrame:
    """Runs of days on which a job is in the accepted dataset.

    A day's dataset holds the jobs that stand accepted when the day begins.
    Returns ``job_id``, ``first_date`` and ``last_date`` (null: until now).
    """
    now = F.coalesce(F.col("stage") == ACCEPTANCE, F.lit(False))
    before = F.coalesce(F.col("previous_stage") == ACCEPTANCE, F.lit(False))
    moves = daily_standing(changes).withColumn("enters", now).where(now != before)
    until = F.lead("day").over(Window.partitionBy("job_id").orderBy("day"))
    return moves.withColumn("last_date", until).where("enters").select("job_id", F.date_add("day", 1).alias("first_date"), "last_date")


def dataset_on(history: DataFrame, day) -> DataFrame:
    """The rows that a dataset with ``first_date`` and ``last_date`` held on ``day``."""
    day = F.lit(as_date(day))
    return history.where((F.col("first_date") <= day) & (F.col("last_date").isNull() | (F.col("last_date") >= day)))
