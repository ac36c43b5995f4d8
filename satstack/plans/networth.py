"""Net worth, weekly summaries and the unified transaction view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from satstack.functions.time import round_quarter_hour
from satstack.operators.spine import day_spine, kept_together
from satstack.plans.banking import CARD_TYPES, CASH_TYPES


def _share(c: str) -> Column:
    return F.when(F.col("total_net_worth") != 0, F.col(c) / F.col("total_net_worth") * 100)


def _week(d: Column) -> Column:
    """Monday of the ISO week."""
    return F.to_date(F.date_trunc("week", d))


def stored_values(snapshots: DataFrame) -> DataFrame:
    """The values of daily snapshots read back from storage, which forgets how rows were dealt, as ``net_worth_snapshots`` takes them."""
    return kept_together(snapshots.select("portfolio_id", "date", "portfolio_value_usd"), "portfolio_id")


def net_worth_snapshots(accounts: DataFrame, balances: DataFrame, inv_history: DataFrame, snapshots: DataFrame, start, end) -> DataFrame:
    """Per portfolio with accounts and day: cash, investments, bitcoin, card debt.

    Account balances are summed in exact cents; an account counts 0 before
    its first row.  Only the days on which a balance changes are shuffled: a
    portfolio's balance is the running sum of its accounts' changes.
    """
    first = F.to_date(F.lit(str(start)))
    acct = accounts.select("account_id", "portfolio_id", "account_type")
    changes = balances.filter(F.col("change_cents") != 0).select("account_id", F.greatest("date", first).alias("date"), "change_cents")
    cash_debt = changes.join(acct, "account_id").groupBy("portfolio_id", "date").agg(
        F.sum(F.when(F.col("account_type").isin(CASH_TYPES), F.col("change_cents"))).alias("cash"),
        F.sum(F.when(F.col("account_type").isin(CARD_TYPES), F.col("change_cents"))).alias("card"),
    )
    ports = kept_together(accounts.select("portfolio_id"), "portfolio_id").distinct().withColumn("first", first)
    days = day_spine(ports, ["portfolio_id"], "first", end).withColumn("_day", F.lit(True))
    parts = [
        kept_together(cash_debt, "portfolio_id"),
        inv_history.select("portfolio_id", "date", "investment_value_usd"),
        snapshots.select("portfolio_id", "date", "portfolio_value_usd"),
    ]
    # All parts are dealt by portfolio, so they are laid side by side where they are; joins by day would shuffle every day.
    for part in parts:
        days = days.unionByName(part.filter(F.col("portfolio_id").isNotNull() & (F.col("date") >= first)), allowMissingColumns=True)
    values = ["_day", "cash", "card", "investment_value_usd", "portfolio_value_usd"]
    j = days.groupBy("portfolio_id", "date").agg(*[F.max(c).alias(c) for c in values]).filter("_day")
    so_far = Window.partitionBy("portfolio_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast("decimal(38,2)")
    cash = F.coalesce(F.sum("cash").over(so_far), zero).cast("double")
    debt = (-F.coalesce(F.sum("card").over(so_far), zero)).cast("double")
    inv = F.coalesce(F.col("investment_value_usd"), F.lit(0.0))
    btc = F.coalesce(F.col("portfolio_value_usd"), F.lit(0.0))
    j = j.select("portfolio_id", "date", cash.alias("cash_usd"), debt.alias("card_debt_usd"), inv.alias("investment_usd"), btc.alias("bitcoin_usd"))
    total = F.col("cash_usd") + F.col("investment_usd") + F.col("bitcoin_usd") - F.col("card_debt_usd")
    j = j.withColumn("total_net_worth", total)
    prev = F.lag("total_net_worth").over(Window.partitionBy("portfolio_id").orderBy("date"))
    j = j.withColumn("_prev", prev)
    return j.select(
        "portfolio_id", "date", "cash_usd", "card_debt_usd", "investment_usd", "bitcoin_usd", "total_net_worth",
        (F.col("total_net_worth") - F.col("_prev")).alias("daily_change_usd"),
        F.when(F.col("_prev") != 0, (F.col("total_net_worth") - F.col("_prev")) / F.col("_prev") * 100).alias("daily_change_pct"),
        _share("bitcoin_usd").alias("bitcoin_pct"),
        _share("investment_usd").alias("investment_pct"),
        _share("cash_usd").alias("cash_pct"),
    )


def total_net_worth(nw: DataFrame) -> DataFrame:
    latest = nw.groupBy("portfolio_id").agg(
        F.max(F.struct("date", "total_net_worth", "cash_usd", "investment_usd", "bitcoin_usd", "card_debt_usd")).alias("r")
    )
    return latest.select(
        "portfolio_id", F.col("r.date").alias("as_of_date"), "r.total_net_worth", "r.cash_usd", "r.investment_usd",
        "r.bitcoin_usd", "r.card_debt_usd",
    )


def time_to_goal(nw: DataFrame, goals: list[float], extra_incomes: list[float], year_before, today) -> DataFrame:
    """Per portfolio, goal and extra monthly income: months until the total reaches the goal at last year's pace.

    ``first_reached`` is the first day on which the goal was met, even if it was
    lost again; 0 months mean that it is met today, and null that it never will be.
    """
    total, date = F.col("total_net_worth"), F.col("date")
    on = lambda day: F.max(F.when(date == F.to_date(F.lit(str(day))), total))
    reached = F.array(*[F.min(F.when(total >= goal, date)) for goal in goals])
    now = nw.groupBy("portfolio_id").agg(on(today).alias("current_usd"), ((on(today) - on(year_before)) / 12).alias("_pace"), reached.alias("_reached"))
    rows = now.select("*", F.posexplode(F.array(*map(F.lit, goals))).alias("_goal", "goal_usd"))
    rows = rows.select("*", F.explode(F.array(*map(F.lit, extra_incomes))).alias("additional_monthly_income"))
    rows = rows.withColumn("monthly_change_usd", F.col("_pace") + F.col("additional_monthly_income"))
    missing, pace = F.col("goal_usd") - F.col("current_usd"), F.col("monthly_change_usd")
    guess = F.ceil(missing / pace)
    enough = lambda months: F.col("current_usd") + months * pace >= F.col("goal_usd")
    # Division may round across a whole number.
    months = F.when(enough(guess - 1), guess - 1).when(enough(guess), guess).otherwise(guess + 1)
    return rows.select(
        "portfolio_id", "goal_usd", "additional_monthly_income", "current_usd", "monthly_change_usd",
        F.get("_reached", F.col("_goal")).alias("first_reached"),
        F.when(missing <= 0, F.lit(0)).when(pace > 0, months).cast("bigint").alias("months_to_goal"),
    )


def weekly_summary(nw: DataFrame, spend: DataFrame, income: DataFrame, flagged: DataFrame) -> DataFrame:
    """Per portfolio and ISO week: net-worth change, spend, income, savings, flags."""
    weeks = nw.groupBy("portfolio_id", _week(F.col("date")).alias("week_start")).agg(
        F.max(F.struct("date", "total_net_worth")).getField("total_net_worth").alias("_last")
    )
    prev = F.lag("_last").over(Window.partitionBy("portfolio_id").orderBy("week_start"))
    weeks = weeks.withColumn("net_worth_change_usd", F.col("_last") - prev)
    sp = spend.groupBy("portfolio_id", _week(F.col("date")).alias("week_start")).agg(
        F.sum(F.abs("amount").cast("decimal(20,2)")).alias("_sp")
    )
    inc = income.groupBy("portfolio_id", _week(F.col("date")).alias("week_start")).agg(
        F.sum(F.col("amount").cast("decimal(20,2)")).alias("_inc")
    )
    fl = flagged.filter(F.col("timestamp").isNotNull()).groupBy(
        "portfolio_id", _week(round_quarter_hour(F.col("timestamp"))).alias("week_start")
    ).agg(F.count(F.lit(1)).alias("flagged_count"))
    j = weeks.join(sp, ["portfolio_id", "week_start"], "left").join(inc, ["portfolio_id", "week_start"], "left").join(
        fl, ["portfolio_id", "week_start"], "left"
    )
    s = F.coalesce(F.col("_sp"), F.lit(0)).cast("double")
    i = F.coalesce(F.col("_inc"), F.lit(0)).cast("double")
    return j.select(
        "portfolio_id", "week_start", "net_worth_change_usd", s.alias("spend_usd"), i.alias("income_usd"),
        F.when(i != 0, (i - s) / i * 100).alias("savings_rate_pct"),
        F.coalesce("flagged_count", F.lit(0).cast("bigint")).alias("flagged_count"),
    )


def financial_transactions(ledger: DataFrame, bank_eq: DataFrame, inv: DataFrame, closes: DataFrame) -> DataFrame:
    """One view of bitcoin, bank and investment rows: date, dollars, bitcoin."""
    btc = ledger.select(
        "portfolio_id", F.lit("bitcoin").alias("domain"),
        F.to_date(round_quarter_hour(F.col("timestamp"))).alias("date"),
        "amount_usd", F.col("amount_btc").alias("btc_equivalent"),
    )
    bank = bank_eq.select("portfolio_id", F.lit("bank").alias("domain"), "date", F.col("amount").alias("amount_usd"), "btc_equivalent")
    c = closes.select("date", F.col("close").alias("_close"))
    # One row per calendar day: a calendar-bounded side.
    invest = inv.join(F.broadcast(c), "date", "left").select(
        "portfolio_id", F.lit("investment").alias("domain"), "date", "amount_usd",
        F.when(F.col("_close") != 0, F.abs("amount_usd") / F.col("_close")).alias("btc_equivalent"),
    )
    return btc.unionByName(bank).unionByName(invest)
