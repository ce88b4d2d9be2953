"""Composition of the operators into the clean layer, the star schema and the measure model.

:class:`StarBuild` wires raw inputs to every derived table as lazy DataFrames.
Nothing runs until a result is written or collected, so Catalyst sees each
report as one plan from the Parquet scans up: filters and column pruning reach
the scans, and subplans shared by several branches are computed once per
query (exchange reuse). Each attribute is built once per instance.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import cleaning, dimensions, facts, measures, scoring
from ..sources.tables import SourceTables
from ..sources.warehouse import stored

# Calendar covered by the date dimension.
CALENDAR_START = date(2024, 1, 1)
CALENDAR_END = date(2024, 12, 31)


def latest_tickets_on(versions: DataFrame, days: list[date]) -> DataFrame:
    """Clean tickets of the given business dates, from all their typed versions.

    A re-sent ticket counts only on the date of its latest version. Only tickets that had one of the
    dates in any version are compared, so the others are never shuffled.
    """
    on_days = F.col("ticket_date").isin(days)
    ticket, row = cleaning.ticket_version_key()
    keys = stored(versions.where(on_days).select(ticket.alias("_ticket"), row.alias("_row")).distinct(), "ticket-keys")
    theirs = versions.join(keys, ticket.eqNullSafe(keys["_ticket"]) & row.eqNullSafe(keys["_row"]), "left_semi")
    return cleaning.keep_latest_ticket(theirs).where(on_days)


class StarBuild:
    """Clean tables, dimensions, facts and scores derived from one set of landed inputs.

    ``run_date`` is the day tenure is counted to and new dimension members take
    effect. ``loaded_before`` (optional) restricts feeds and roster to rows
    landed before that instant, which reproduces the state of an earlier run.
    ``business_date`` (optional) restricts calls, tickets and all that follows from
    them to one day.
    """

    def __init__(
        self,
        sources: SourceTables,
        run_date: date,
        calendar: tuple[date, date] = (CALENDAR_START, CALENDAR_END),
        loaded_before=None,
        business_date: date | None = None,
    ):
        self.sources = sources
        self.spark = sources.spark
        self.run_date = run_date
        self.calendar = calendar
        self.loaded_before = loaded_before
        self.business_date = business_date

    def _landed(self, df: DataFrame) -> DataFrame:
        if self.loaded_before is None:
            return df
        return df.where(F.col("loaded_at") < self.loaded_before)

    # ------------------------------------------------------------------ raw inputs

    @cached_property
    def call_feed(self) -> DataFrame:
        return self._landed(self.sources.call_feed)

    @cached_property
    def ticket_feed(self) -> DataFrame:
        return self._landed(self.sources.ticket_feed)

    @cached_property
    def roster_extract(self) -> DataFrame:
        return self._landed(self.sources.roster_extract)

    # ------------------------------------------------------------------ clean layer

    @cached_property
    def clean_calls(self) -> DataFrame:
        calls = cleaning.clean_calls(self.call_feed)
        return calls if self.business_date is None else calls.where(F.col("call_date") == F.lit(self.business_date))

    @cached_property
    def clean_tickets(self) -> DataFrame:
        if self.business_date is None:
            return cleaning.clean_tickets(self.ticket_feed)
        versions = cleaning.check_ticket_sla(cleaning.ticket_versions(self.ticket_feed))
        return latest_tickets_on(versions, [self.business_date]).select(*cleaning.TICKET_COLUMNS)

    @cached_property
    def roster(self) -> DataFrame:
        return cleaning.clean_roster(self.roster_extract, self.run_date)

    # ------------------------------------------------------------------ dimensions

    @cached_property
    def agent_dim(self) -> DataFrame:
        return dimensions.upsert_agent_dim(self.sources.agent_dim, self.roster, self.run_date)

    @cached_property
    def department_dim(self) -> DataFrame:
        return dimensions.upsert_department_dim(self.sources.department_dim, self.roster)

    @cached_property
    def date_dim(self) -> DataFrame:
        return dimensions.build_date_dim(self.spark, *self.calendar)

    @cached_property
    def priority_dim(self) -> DataFrame:
        return dimensions.build_priority_dim(self.spark)

    @cached_property
    def agent_keys(self) -> DataFrame:
        return facts.agent_keys(self.agent_dim, self.roster, self.department_dim)

    # ------------------------------------------------------------------ facts and scores

    @cached_property
    def call_fact(self) -> DataFrame:
        return facts.load_call_fact(self.clean_calls, self.agent_keys, self.date_dim)

    @cached_property
    def ticket_fact(self) -> DataFrame:
        return facts.load_ticket_fact(self.clean_tickets, self.agent_keys, self.date_dim, self.priority_dim)

    @cached_property
    def kpi(self) -> DataFrame:
        return scoring.score_agents_daily(self.call_fact, self.ticket_fact)

    # ------------------------------------------------------------------ measure model

    @cached_property
    def activity(self) -> DataFrame:
        """Agent-day partials of all clean calls and tickets (validity ignored) with roster attributes."""
        return measures.activity(self.clean_calls, self.clean_tickets, self.roster)

    @cached_property
    def call_activity(self) -> DataFrame:
        """Agent-day partials of calls alone."""
        return measures.activity(self.clean_calls, None, self.roster)

    @cached_property
    def ticket_activity(self) -> DataFrame:
        """Agent-day partials of tickets alone."""
        return measures.activity(None, self.clean_tickets, self.roster)
