"""Resolve ticket exchange chains back to the original ticket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.graphs import find_roots
from lakeloom.operators.joins import lookup
from lakeloom.silver.tickets import get_current_versions
from lakeloom.storage.scratch import materialize


def exchange_chains(tickets: DataFrame) -> DataFrame:
    """Return each ticket's original ticket id, number of exchanges and price change.

    A ticket with no known parent is its own original. All three values are null if the exchange
    chain contains a cycle. Only exchanged tickets are included in the graph traversal.
    """
    columns = ("ticket_id", "replaces_ticket_id", "ticket_price")
    current_tickets = materialize(
        get_current_versions(tickets, *columns).select(*columns), "tickets"
    )
    edges = current_tickets.select(
        F.col("ticket_id").alias("node"), F.col("replaces_ticket_id").alias("parent")
    )
    known_ids = current_tickets.select(F.col("ticket_id").alias("parent"))
    roots = find_roots(
        lookup(edges.where(F.col("parent").isNotNull()), known_ids, ["parent"], "inner")
    )

    original_prices = current_tickets.select(
        F.col("ticket_id").alias("root"), F.col("ticket_price").alias("first_price")
    )
    resolved_chains = lookup(roots, original_prices, ["root"]).select(
        F.col("node").alias("ticket_id"),
        F.struct("root", "steps", "first_price").alias("walk"),
    )
    default_chain = F.struct(
        F.col("ticket_id").alias("root"),
        F.lit(0).cast("long").alias("steps"),
        F.col("ticket_price").alias("first_price"),
    )
    chain = F.coalesce("walk", default_chain)
    return current_tickets.join(resolved_chains, "ticket_id", "left").select(
        "ticket_id",
        chain["root"].alias("original_ticket_id"),
        chain["steps"].cast("int").alias("exchanges"),
        (F.col("ticket_price") - chain["first_price"]).alias("price_change"),
    )
