"""Flatten the nested campaign and ticket documents into relational rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.functions.dates import parse_document_time


def flatten_interactions(campaigns: DataFrame) -> DataFrame:
    """One row per element of ``Interactions`` with the document's keys and counters.

    Null or empty arrays give no row and repeated elements give a row each.
    Texts stay exactly as stored; ``event_time`` is the parsed element time.
    """
    return (campaigns
            .select(F.col("CustomerID").alias("customer_id"),
                    F.col("CampaignID").alias("campaign_id"),
                    F.col("Engagement.Opens").alias("opens"),
                    F.col("Engagement.Clicks").alias("clicks"),
                    F.explode("Interactions").alias("i"))
            .select("customer_id", "campaign_id", "opens", "clicks",
                    F.col("i.InteractionID").alias("interaction_id"),
                    F.col("i.Timestamp").alias("timestamp_text"),
                    parse_document_time(F.col("i.Timestamp")).alias("event_time"),
                    F.col("i.Channel").alias("channel"),
                    F.col("i.Action").alias("action")))


def flatten_tickets(tickets: DataFrame) -> DataFrame:
    """One flat row per ticket: status and category lifted out of ``Issue``, time parsed."""
    return tickets.select(
        F.col("TicketID").alias("ticket_id"),
        F.col("CustomerID").alias("customer_id"),
        parse_document_time(F.col("Timestamp")).alias("event_time"),
        F.col("Issue.Status").alias("status"),
        F.col("Issue.Category").alias("category"))
