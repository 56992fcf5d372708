"""Complaint-log operators: deduplication, daily counts, gaps, episodes and lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cxlens.operators.sequence import bucketed_unique, linked
from cxlens.schemas import TECHNICAL

MICROS_PER_HOUR = 3_600_000_000.0


def deduplicate(tickets: DataFrame, *columns: str) -> DataFrame:
    """One row per ticket with its id and ``columns`` (by default all).

    Rows sharing a ticket_id are identical re-deliveries, so whole rows are
    compared, which Spark does by hashing.
    """
    return (tickets.select("ticket_id", *columns) if columns else tickets).distinct()


def is_technical(value: str = TECHNICAL) -> Column:
    return F.col("sr_classification") == F.lit(value)


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end`` (timestamps without zone)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e)


def counts_by(tickets: DataFrame, dims: list[str]) -> DataFrame:
    """Distinct tickets and distinct non-null complainants per ``dims`` (column names).

    Deduplicated tickets are first counted per (dims, msisdn): each ticket
    has one key, so summing those counts gives distinct tickets and counting
    non-null keys gives distinct complainants, with no distinct-aggregate
    expansion and with a hot key combined map-side.
    """
    per_key = deduplicate(tickets, *dims, "msisdn").groupBy(*dims, "msisdn").agg(F.count(F.lit(1)).alias("_tickets"))
    return per_key.groupBy(*dims).agg(
        F.sum("_tickets").alias("tickets"), F.count("msisdn").alias("complainants"))


def gaps(tickets: DataFrame) -> DataFrame:
    """Each ticket with the previous ticket of the same key (order: opened_at, ticket_id)."""
    t = bucketed_unique(tickets.where(F.col("msisdn").isNotNull()), "msisdn", "opened_at", "ticket_id")
    return linked(t, "msisdn", "opened_at", "ticket_id")


def episodes(tickets: DataFrame, quiet_hours: float = 72.0, value: str = TECHNICAL) -> DataFrame:
    """Group each key's tickets into episodes split by quiet gaps longer than ``quiet_hours``."""
    t = bucketed_unique(tickets.where(F.col("msisdn").isNotNull()), "msisdn", "opened_at", "ticket_id")
    numbered = linked(t, "msisdn", "opened_at", "ticket_id", int(quiet_hours * MICROS_PER_HOUR))
    return numbered.groupBy("msisdn", "_seq").agg(
        F.min("opened_at").alias("episode_start"),
        F.max("opened_at").alias("episode_end"),
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(is_technical(value)).alias("technical_tickets")).drop("_seq")
