"""User edits laid over base rows, the review queue and links.

Edits are never written into the base tables: they live in an append-only
log (``edit_seq, entity, key, field, value``) and are merged on read, the
latest edit of a field winning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from satstack.functions.rules import source_type
from satstack.operators.overlay import flag_value, latest_edits
from satstack.plans.ledger import LEDGER_COLUMNS


def apply_edits(ledger: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Every ledger row with ``flagged`` and ``review_notes`` from its latest edits."""
    e = latest_edits(edit_log, "transaction", ["flagged", "review_notes"]).select(
        F.col("key").alias("_key"), "flagged", "review_notes"
    )
    j = ledger.join(e, ledger["id"] == e["_key"], "left")
    return j.select(
        *LEDGER_COLUMNS,
        F.coalesce(flag_value(F.col("flagged")), F.lit(False)).alias("flagged"),
        "review_notes",
    )


def flagged_transactions(edited: DataFrame) -> DataFrame:
    return edited.filter(F.col("flagged")).select(
        "portfolio_id", "id", "timestamp", "source", "type", "amount_btc", "amount_usd", "review_notes"
    )


def apply_setting_edits(accounts: DataFrame, ledger: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Active state of accounts and sources after the latest ``is_active`` edits."""
    acc_e = latest_edits(edit_log, "account", ["is_active"]).select("key", F.col("is_active").alias("_v"))
    acc = accounts.select(F.lit("account").alias("entity"), F.col("account_id").alias("key"), "portfolio_id", F.col("is_active").alias("_base"))
    src_e = latest_edits(edit_log, "source", ["is_active"]).select("key", F.col("is_active").alias("_v"))
    src = ledger.select(F.lit("source").alias("entity"), F.lower("source").alias("key"), "portfolio_id").distinct().withColumn("_base", F.lit(True))
    a = acc.join(acc_e, "key", "left")
    s = src.join(src_e, "key", "left")
    u = a.unionByName(s)
    return u.select("entity", "key", "portfolio_id", F.coalesce(flag_value(F.col("_v")), F.col("_base")).alias("is_active"))


def transaction_detail(ledger: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """All properties of the selected transactions; a semi-join never multiplies rows."""
    return ledger.join(selected_ids.select(F.col("key").alias("id")), "id", "left_semi").select(*LEDGER_COLUMNS)


def edited_transaction_ids(edit_log: DataFrame) -> DataFrame:
    return edit_log.filter(F.col("entity") == "transaction").select("key")


# Entity links: the two entities and the columns that join them.
LINKS = {
    "transaction_source": ("transaction", "source", ["portfolio_id", "source"]),
    "snapshot_transactions": ("snapshot", "transaction", ["portfolio_id", "date"]),
    "bank_account": ("bank_transaction", "account", ["account_id"]),
    "investment_account": ("investment_transaction", "account", ["account_id"]),
    "bank_category_month": ("bank_transaction", "category_month", ["portfolio_id", "category", "month"]),
    "net_worth_snapshot": ("net_worth", "snapshot", ["portfolio_id", "date"]),
}
# Link columns whose values stay few however many portfolios there are.
FEW_VALUES = ["source", "date", "category", "month"]


def follow_link(selected: DataFrame, target: DataFrame, link: str) -> DataFrame:
    """The rows of ``target`` linked to any row of ``selected``.

    The two are the link's entities, in the order of the walk.  ``selected``
    carries the filters of the caller; the walk is a left-semi join on the
    link's columns, so the filter crosses the link without multiplying target
    rows.  A null links with nothing.  Target rows whose day, month, category or
    source isn't selected in any portfolio are left out before the shuffle.
    """
    columns = LINKS[link][2]
    few = [c for c in columns if c in FEW_VALUES]
    near = target.join(F.broadcast(selected.select(*few).distinct()), few, "left_semi") if few else target
    return near.join(selected.select(*columns), columns, "left_semi").select(*target.columns)


def follow_all_links(entities: dict[str, DataFrame], selections: dict[str, str]) -> DataFrame:
    """Every link walked both ways from the selected rows of each entity.

    Returns one row per link, direction and linked row: ``link``, the entity
    walked ``from_entity`` and ``to_entity``, and the linked row as JSON.
    """
    walks = []
    for link, (left, right, _) in LINKS.items():
        for start, end in ((left, right), (right, left)):
            rows = follow_link(entities[start].filter(selections[start]), entities[end], link)
            walks.append(rows.select(
                F.lit(link).alias("link"), F.lit(start).alias("from_entity"), F.lit(end).alias("to_entity"),
                "portfolio_id", F.to_json(F.struct(*rows.columns)).alias("linked_row"),
            ))
    return reduce(DataFrame.unionByName, walks)


def transactions_for_link(ledger: DataFrame) -> DataFrame:
    """Ledger rows with the link columns they expose (``date`` is the snapshot day)."""
    from satstack.functions.time import rounded_date

    return ledger.withColumn("date", rounded_date(F.col("timestamp"))).withColumn("source_type", source_type(F.col("source")))
