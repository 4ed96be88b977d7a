"""Jobs that run day by day over the topic archive and keep what later days need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.daily import ADDITIONS, RECORDS, answers_by_day, daily_additions, daily_records, day_of
from feedlens.operators.insights import ANSWER_COLUMNS
from feedlens.plans.feeds import topic_messages
from feedlens.schemas import TOPIC_OF
from feedlens.sources.days import DayTables
from feedlens.sources.tables import job_dir

ANSWERS = "run_date date, " + ", ".join(f"{name} {kind}" for name, kind in ANSWER_COLUMNS)


def answer_new_days(spark: SparkSession, messages: DataFrame, root: str) -> DataFrame:
    """Answer the nine questions for every day that is new in ``messages``; all days' answers.

    Only messages of new days are parsed. A day that got further messages since it was
    answered is run again, and so are the days after it, whose answers build on it.
    Summaries and answers are kept under ``root``.
    """
    ours = messages.where(F.col("topic").isin(*TOPIC_OF.values()))
    sizes = dict(ours.groupBy(day_of("timestamp")).count().collect())
    tables = DayTables(spark, root)
    changed = [day for day, n in sizes.items() if tables.messages.get(day) != n]
    if changed:
        first = min(changed)
        new_days = sorted(day for day in sizes if day >= first)
        old_days = sorted(day for day in tables.runs if day < first)
        tables.write_all(daily_records(ours.where(F.col("timestamp") >= F.lit(first).cast("timestamp_ntz"))))
        old = {name: tables.read(name, schema, old_days) for name, schema in RECORDS.items()}
        new = {name: tables.read(name, schema, new_days, own=True) for name, schema in RECORDS.items()}
        tables.write_all(daily_additions(old, new))
        added = {
            name: tables.read(name, schema, old_days).unionByName(tables.read(name, schema, new_days, own=True))
            for name, schema in ADDITIONS.items()
        }
        tables.write("answers", answers_by_day(added, new_days), day="run_date")
        tables.enter({day: sizes[day] for day in new_days})
    return tables.read("answers", ANSWERS, sorted(tables.runs), day="run_date")


def incremental_daily_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine answers as they stood after every day of the topic archive, each day read once."""
    return answer_new_days(spark, topic_messages(spark, data_dir), job_dir(spark, "incremental_daily_answers", data_dir))
