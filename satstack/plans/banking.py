"""Bank and card accounts: normalisation, categories, transfers, balances,
spending, cash flow and personal inflation.

Row identity: bank exports overlap and repeat rows, so a normalised row is
keyed by ``(account_id, date, description, amount, n)`` where ``n`` numbers
equal rows.  Windows here run either per account and day-sized group or on
tables already reduced to one row per month, never over a whole portfolio's
raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from satstack.functions.money import FINE_SCALE, cents
from satstack.functions.time import month_key, round_quarter_hour
from satstack.operators.pairing import mark_pairs
from satstack.operators.spine import fill_days, month_spine

ROW_KEY = ["account_id", "date", "description", "amount", "n"]
CASH_TYPES = ["checking", "savings", "hysa"]
CARD_TYPES = ["credit_card"]

# Description rules, in priority order: the first category whose pattern
# occurs (case-insensitively) in the description wins; otherwise "other".
CATEGORY_RULES = [
    ("transfer", ["TRANSFER TO", "TRANSFER FROM", "PAYMENT THANK YOU", "CARD SERVICES PAYMENT", "MONEYLINK"]),
    ("income", ["PAYROLL", "DIR DEP", "INTEREST PAYMENT"]),
    ("groceries", ["GROCERY", "MARKET", "FOODS"]),
    ("dining", ["CAFE", "BISTRO", "PIZZA"]),
    ("subscriptions", ["STREAMFLIX", "CLOUDVAULT", "NEWSLEAF"]),
    ("housing", ["RENT", "PROPERTY MGMT"]),
    ("transportation", ["FUEL", "TRANSIT", "RIDEHOP"]),
    ("healthcare", ["CLINIC", "PHARMACY"]),
    ("entertainment", ["CINEMA", "ARCADE"]),
    ("shopping", ["MKTPLACE", "HOMEGOODS"]),
    ("utilities", ["POWER", "INTERNET", "WATER"]),
]
# Descriptions that mark a transfer leg even when its partner is not found.
TRANSFER_MARKERS = ["TRANSFER", "PAYMENT THANK YOU", "CARD SERVICES PAYMENT"]
WAGE_MARKERS = ["PAYROLL", "DIR DEP"]
INTEREST_MARKER = "INTEREST PAYMENT"
CONTRIBUTION_MARKER = "MONEYLINK"


def _contains_any(text: Column, patterns: list[str]) -> Column:
    up = F.upper(text)
    cond = F.lit(False)
    for p in patterns:
        cond = cond | F.coalesce(up.contains(p), F.lit(False))
    return cond


def clean_description(d: Column) -> Column:
    """Trimmed, inner runs of white space collapsed; case and Unicode kept."""
    return F.regexp_replace(F.regexp_replace(d, r"^\s+|\s+$", ""), r"\s+", " ")


def _signed(bank_txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows of known accounts, signed so money in is positive."""
    acct = accounts.select("account_id", "portfolio_id", "account_type")
    rows = bank_txns.join(acct, "account_id", "inner")
    signed = F.when(F.col("account_type").isin(CARD_TYPES), -F.col("amount")).otherwise(F.col("amount"))
    return rows.select(
        "portfolio_id", "account_id", "account_type",
        F.col("posted_date").alias("date"),
        clean_description(F.col("description")).alias("description"),
        signed.alias("amount"),
        "bank_category",
    )


def _numbered(rows: DataFrame) -> DataFrame:
    """Adds ``n``, which numbers equal rows; an account belongs to one portfolio."""
    w = Window.partitionBy("portfolio_id", "account_id", "date", "description", "amount").orderBy(F.col("bank_category").asc_nulls_last())
    return rows.withColumn("n", F.row_number().over(w).cast("int"))


def normalize_bank(bank_txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows of known accounts, signed so money in is positive, repeats numbered."""
    return _numbered(_signed(bank_txns, accounts))


def category_of(description: Column) -> Column:
    expr = None
    for cat, pats in CATEGORY_RULES:
        cond = _contains_any(description, pats)
        expr = F.when(cond, cat) if expr is None else expr.when(cond, cat)
    return expr.otherwise("other")


def categorize(bank: DataFrame) -> DataFrame:
    cat = category_of(F.col("description"))
    return bank.withColumn("category", cat).withColumn("is_income", F.col("category") == "income")


def detect_transfers(bank: DataFrame) -> DataFrame:
    """Adds ``is_transfer``: paired opposite legs, or a transfer description.

    Within one portfolio, date and absolute amount, the k-th debit and k-th
    credit (each ordered by account, description, n) pair when their
    accounts differ.
    """
    side = F.when(F.col("amount") < 0, "debit").when(F.col("amount") > 0, "credit")
    legs = mark_pairs(
        bank.withColumn("_abs", F.abs("amount")), ["portfolio_id", "date", "_abs"], side, "account_id", ["account_id", "description", "n"], "_paired"
    )
    is_transfer = F.col("_paired") | _contains_any(F.col("description"), TRANSFER_MARKERS)
    return legs.withColumn("is_transfer", is_transfer).drop("_abs", "_paired")


def classified(bank_txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Normalised rows with category, income and transfer flags.

    Repeats are numbered and transfers paired within a portfolio's day, so
    dealing rows by those once is the only shuffle.
    """
    return detect_transfers(categorize(_numbered(_signed(bank_txns, accounts).repartition("portfolio_id", "date"))))


def with_btc_equivalent(rows: DataFrame, closes: DataFrame, amount_col: str = "amount") -> DataFrame:
    """Adds ``close_usd`` (that day's close) and ``btc_equivalent`` = |amount| / close.

    ``closes`` has one row per calendar day, so the broadcast is bounded.
    """
    c = closes.select("date", F.col("close").alias("close_usd"))
    j = rows.join(F.broadcast(c), "date", "left")
    return j.withColumn("btc_equivalent", F.when(F.col("close_usd") != 0, F.abs(F.col(amount_col)) / F.col("close_usd")))


def account_balance(bank: DataFrame, end) -> DataFrame:
    """Daily running balance per account, exact in cents, and days since zero."""
    day = bank.groupBy("account_id", "date").agg(F.sum(cents(F.col("amount"))).alias("chg"))
    d = fill_days(day, ["account_id"], end, ["chg"]).withColumn("chg", F.coalesce("chg", F.lit(0).cast("decimal(20,2)")))
    w = Window.partitionBy("account_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("bal", F.sum("chg").over(w))
    last_zero = F.max(F.when(F.col("bal") == 0, F.col("date"))).over(w)
    return d.select(
        "account_id", "date",
        F.col("chg").cast("double").alias("day_change"),
        F.col("bal").cast("double").alias("balance"),
        F.datediff("date", last_zero).cast("int").alias("days_since_zero"),
        F.col("bal").alias("balance_cents"),
        F.col("chg").alias("change_cents"),
    )


def spending_rows(cls: DataFrame) -> DataFrame:
    """Debits that are neither transfers nor income."""
    return cls.filter(
        (F.col("amount") < 0) & ~F.col("is_transfer") & ~F.col("category").isin("transfer", "income")
    )


def income_rows(cls: DataFrame) -> DataFrame:
    return cls.filter(F.col("is_income") & (F.col("amount") > 0) & ~F.col("is_transfer"))


def spending_by_category(spend: DataFrame) -> DataFrame:
    """Monthly spending per portfolio and category; ``spend`` has ``btc_equivalent``."""
    agg = spend.groupBy("portfolio_id", "category", month_key(F.col("date")).alias("month")).agg(
        F.sum(cents(F.abs("amount"))).alias("_total"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum(F.col("btc_equivalent").cast(f"decimal(38,{FINE_SCALE})")).alias("_btc"),
    )
    month_total = F.sum("_total").over(Window.partitionBy("portfolio_id", "month"))
    total = F.col("_total").cast("double")
    return agg.select(
        "portfolio_id", "category", "month",
        total.alias("total_spent"),
        "transaction_count",
        (total / F.col("transaction_count")).alias("avg_transaction_size"),
        (total / month_total.cast("double") * 100).alias("pct_of_total_spending"),
        F.coalesce(F.col("_btc").cast("double"), F.lit(0.0)).alias("btc_equivalent_spent"),
        F.concat_ws("-", "category", "month").alias("category_month_id"),
    )


def _or_zero(c: str) -> Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def _change_pct(cur: str, prior: str) -> Column:
    return F.when(F.col(prior) != 0, (F.col(cur) - F.col(prior)) / F.col(prior) * 100)


def monthly_cash_flow(cls: DataFrame, spend: DataFrame, ledger: DataFrame) -> DataFrame:
    """Income, expenses, contributions, bitcoin buys and savings rate per month."""
    bank_m = cls.select("portfolio_id", month_key(F.col("date")).alias("month"), "amount", "is_income", "is_transfer", "description")
    inc = F.when(F.col("is_income") & (F.col("amount") > 0) & ~F.col("is_transfer"), cents(F.col("amount")))
    contrib = F.when((F.col("amount") < 0) & _contains_any(F.col("description"), [CONTRIBUTION_MARKER]), cents(F.abs("amount")))
    bank = bank_m.groupBy("portfolio_id", "month").agg(F.sum(inc).alias("inc"), F.sum(contrib).alias("contrib"))
    exp = spend.groupBy("portfolio_id", month_key(F.col("date")).alias("month")).agg(F.sum(cents(F.abs("amount"))).alias("exp"))
    buys = (
        ledger.filter((F.col("type") == "Buy") & F.col("timestamp").isNotNull())
        .groupBy("portfolio_id", month_key(round_quarter_hour(F.col("timestamp"))).alias("month"))
        .agg(F.sum(F.col("amount_usd").cast("decimal(28,8)")).alias("btc"))
    )
    j = bank.join(exp, ["portfolio_id", "month"], "full").join(buys, ["portfolio_id", "month"], "full")
    income, expenses, contributions, btc = (_or_zero(c) for c in ("inc", "exp", "contrib", "btc"))
    net = (F.coalesce(F.col("inc"), F.lit(0)) - F.coalesce(F.col("exp"), F.lit(0))).cast("double")
    return j.select(
        "portfolio_id", "month",
        income.alias("total_income"),
        expenses.alias("total_expenses"),
        contributions.alias("investment_contributions"),
        btc.alias("bitcoin_purchases"),
        net.alias("net_savings"),
        F.when(income != 0, net / income * 100).alias("savings_rate_pct"),
        (F.coalesce(F.col("contrib"), F.lit(0)).cast("decimal(28,8)") + F.coalesce(F.col("btc"), F.lit(0)).cast("decimal(28,8)")).cast("double").alias("total_allocation_to_assets"),
    )


def _category_month_grid(monthly: DataFrame) -> DataFrame:
    """Every (portfolio, category ever spent in, month from first to last)."""
    m = monthly.withColumn("month_start", F.to_date(F.concat(F.col("month"), F.lit("-01"))))
    bounds = m.groupBy("portfolio_id").agg(F.min("month_start").alias("first"), F.max("month_start").alias("last"))
    months = month_spine(bounds, ["portfolio_id"], "first", "last")
    cats = m.select("portfolio_id", "category").distinct()
    grid = months.join(cats, "portfolio_id")
    return grid.join(bounds.select("portfolio_id", "first"), "portfolio_id").join(
        m.select("portfolio_id", "category", "month_start", "total_spent", "btc_equivalent_spent"),
        ["portfolio_id", "category", "month_start"], "left",
    ).fillna(0.0, ["total_spent", "btc_equivalent_spent"])


def personal_inflation(monthly: DataFrame) -> DataFrame:
    """Trailing three-month spend against the same window a year earlier."""
    g = _category_month_grid(monthly)
    w = Window.partitionBy("portfolio_id", "category").orderBy("month_start")
    trail = w.rowsBetween(-2, 0)
    # Months before the first month hold no spending: they count as 0.
    usd = F.col("total_spent").cast("decimal(20,2)")
    btc = F.col("btc_equivalent_spent").cast(f"decimal(38,{FINE_SCALE})")
    g = g.withColumn("cur", F.sum(usd).over(trail).cast("double") / 3).withColumn(
        "cur_btc", F.sum(btc).over(trail).cast("double") / 3
    )
    valid_prior = F.add_months(F.col("month_start"), -14) >= F.col("first")
    g = g.withColumn("prior", F.when(valid_prior, F.lag("cur", 12).over(w))).withColumn(
        "prior_btc", F.when(valid_prior, F.lag("cur_btc", 12).over(w))
    )
    month_total = F.sum(usd).over(Window.partitionBy("portfolio_id", "month_start")).cast("double")
    month = F.date_format("month_start", "yyyy-MM")
    return g.select(
        "portfolio_id", "category", month.alias("month"),
        F.col("cur").alias("avg_spend_current"),
        F.col("prior").alias("avg_spend_prior_year"),
        _change_pct("cur", "prior").alias("yoy_change_pct"),
        F.when(month_total != 0, F.col("total_spent") / month_total).alias("weight_in_budget"),
        _change_pct("cur_btc", "prior_btc").alias("btc_denominated_change_pct"),
        F.concat_ws("-", "category", month).alias("metric_id"),
    )


def personal_inflation_rate(inflation: DataFrame, cpi_monthly: DataFrame) -> DataFrame:
    """Spending-weighted personal rate beside the official CPI year-on-year change."""
    ok = F.col("weight_in_budget").isNotNull() & F.col("yoy_change_pct").isNotNull()
    fine = f"decimal(38,{FINE_SCALE})"
    agg = inflation.groupBy("portfolio_id", "month").agg(
        F.sum(F.when(ok, F.col("weight_in_budget") * F.col("yoy_change_pct")).cast(fine)).cast("double").alias("_wx"),
        F.sum(F.when(ok, F.col("weight_in_budget")).cast(fine)).cast("double").alias("_w"),
    )
    cpi = cpi_monthly.select(F.date_format("month", "yyyy-MM").alias("month"), F.add_months("month", -12).alias("_prev"), "cpi_index")
    prev = cpi_monthly.select(F.col("month").alias("_prev"), F.col("cpi_index").alias("_prev_idx"))
    cpi = cpi.join(prev, "_prev", "left").select(
        "month", F.when(F.col("_prev_idx").isNotNull(), (F.col("cpi_index") / F.col("_prev_idx") - 1) * 100).alias("official_cpi_yoy_pct")
    )
    # One row per calendar month of the index: a calendar-bounded side.
    j = agg.join(F.broadcast(cpi), "month", "left")
    rate = F.when(F.col("_w") != 0, F.col("_wx") / F.col("_w"))
    return j.select("portfolio_id", "month", rate.alias("personal_rate_pct"), "official_cpi_yoy_pct",
                    (rate - F.col("official_cpi_yoy_pct")).alias("gap_pct"))


def spending_anomalies(spend: DataFrame, monthly: DataFrame, new_after_days: int = 90) -> DataFrame:
    """Large charges, first-seen merchants and monthly category spikes."""
    out_cols = ["portfolio_id", "kind", "category", "date", "account_id", "description", "n", "amount"]
    s = spend.withColumn("_abs", F.abs("amount"))
    means = s.groupBy("portfolio_id", "category").agg(F.avg("_abs").alias("_mean"))
    large = s.join(means, ["portfolio_id", "category"]).filter(F.col("_abs") > 2 * F.col("_mean")).select(
        "portfolio_id", F.lit("large").alias("kind"), "category", "date", "account_id", "description", "n", F.col("_abs").alias("amount")
    )
    firsts = s.groupBy("portfolio_id").agg(F.min("date").alias("_first"))
    merchant = F.lower("description")
    seen = s.filter(F.col("description").isNotNull()).groupBy("portfolio_id", merchant.alias("_m")).agg(F.min("date").alias("_m_first"))
    new = (
        s.withColumn("_m", merchant)
        .join(seen, ["portfolio_id", "_m"])
        .join(firsts, "portfolio_id")
        .filter((F.col("date") == F.col("_m_first")) & (F.col("date") >= F.date_add("_first", new_after_days)))
        .select("portfolio_id", F.lit("new_merchant").alias("kind"), "category", "date", "account_id", "description", "n", F.col("_abs").alias("amount"))
    )
    g = _category_month_grid(monthly)
    w = Window.partitionBy("portfolio_id", "category").orderBy("month_start")
    prior3 = F.sum(F.col("total_spent").cast("decimal(20,2)")).over(w.rowsBetween(-3, -1)).cast("double") / 3
    spikes = (
        g.withColumn("_p3", prior3)
        .filter((F.add_months("month_start", -3) >= F.col("first")) & (F.col("total_spent") > 2 * F.col("_p3")))
        .select(
            "portfolio_id", F.lit("spike").alias("kind"), "category", F.col("month_start").alias("date"),
            F.lit(None).cast("string").alias("account_id"), F.lit(None).cast("string").alias("description"),
            F.lit(None).cast("int").alias("n"), F.col("total_spent").alias("amount"),
        )
    )
    return large.select(*out_cols).unionByName(new.select(*out_cols)).unionByName(spikes)


def with_series(bank: DataFrame) -> DataFrame:
    """Adds the ``direction`` and ``merchant`` that name the series a row may belong to.

    Case, spacing and digits of a description don't matter, so a new reference
    number doesn't start a new series.
    """
    merchant = clean_description(F.regexp_replace(F.lower("description"), "[0-9]", ""))
    return bank.withColumns({"direction": F.when(F.col("amount") > 0, "in").otherwise("out"), "merchant": merchant})


def recurring_payments(bank: DataFrame, least_dates: int = 4, least_gap: int = 6, tolerance: int = 3) -> DataFrame:
    """Series of payments in a steady rhythm, with their usual amount and next expected date.

    The rhythm is the median number of days between payments (the lower of two
    middle ones); three quarters of the gaps must lie within ``tolerance`` of it.
    """
    series = ["portfolio_id", "account_id", "direction", "merchant"]
    rows = with_series(bank).filter(F.col("merchant").isNotNull() & (F.col("amount") != 0) & ~F.isnan("amount"))
    # A series has one row per day from here on, however many payments a day has.
    days = rows.groupBy(*series, "date").agg(F.count(F.lit(1)).alias("_n"))
    gap = F.datediff("date", F.lag("date").over(Window.partitionBy(*series).orderBy("date")))
    rhythm = days.withColumn("gap", gap).groupBy(*series).agg(
        F.count(F.lit(1)).alias("occurrences"), F.max("date").alias("last_date"),
        F.expr("percentile_disc(0.5) within group (order by gap)").cast("int").alias("gap_days"),
        F.collect_list("gap").alias("_gaps"),
    ).filter((F.col("occurrences") >= least_dates) & (F.col("gap_days") >= least_gap))
    steady = F.size(F.filter("_gaps", lambda g: F.abs(g - F.col("gap_days")) <= tolerance))
    rhythm = rhythm.filter(4 * steady >= 3 * F.size("_gaps"))
    amounts = rows.groupBy(*series).agg(F.expr("percentile_disc(0.5) within group (order by abs(amount))").alias("typical_amount"))
    return rhythm.join(amounts, series).select(
        *series, "occurrences", "gap_days", "typical_amount", "last_date", F.date_add("last_date", F.col("gap_days")).alias("next_expected_date")
    )


def forecast_cash(bank: DataFrame, accounts: DataFrame, last_day, end) -> DataFrame:
    """Cash of each portfolio on every day after ``last_day`` up to ``end``, and what could be spent on it.

    Series of payments that are due by then, or at most two days late, go on in
    their rhythm; a late one is expected on the first day.  All other money moves
    as it did in the same month a year before, spread evenly.  What is affordable
    on a day never brings a later one below zero.
    """
    cash = accounts.filter(F.col("account_type").isin(CASH_TYPES))
    rows = bank.join(cash.select("account_id"), "account_id", "left_semi")
    last, end_c = F.to_date(F.lit(str(last_day))), F.to_date(F.lit(str(end)))
    first, name = F.date_add(last, 1), ["account_id", "direction", "merchant"]
    series = recurring_payments(rows).filter(F.col("next_expected_date") >= F.date_sub(last, 2))
    times = F.explode(F.sequence(F.lit(0), F.floor(F.datediff(end_c, "next_expected_date") / F.col("gap_days")))).alias("_i")
    due = series.filter(F.col("next_expected_date") <= end_c).select("*", times)
    due = due.withColumn("date", F.greatest(first, F.expr("date_add(next_expected_date, cast(_i * gap_days as int))")))
    expected = due.groupBy("portfolio_id", "date").agg(
        *[F.sum(F.when(F.col("direction") == way, F.col("typical_amount"))).alias(f"expected_{way}") for way in ("in", "out")]
    )
    year_before = with_series(rows).filter(F.col("date").between(F.add_months(first, -12), F.add_months(end_c, -12)))
    others = year_before.join(series.select(*name), name, "left_anti").groupBy("portfolio_id", F.trunc(F.add_months("date", 12), "month").alias("_month")).agg(
        (F.sum(cents(F.col("amount"))).cast("double") / F.day(F.last_day(F.max("date")))).alias("other_change")
    )
    start = account_balance(rows, last_day).filter(F.col("date") == last).join(cash.select("account_id", "portfolio_id"), "account_id")
    start = start.groupBy("portfolio_id").agg(F.sum("balance_cents").cast("double").alias("_start"))
    days = accounts.select("portfolio_id").distinct().select("portfolio_id", F.explode(F.sequence(first, end_c)).alias("date"))
    days = days.withColumn("_month", F.trunc("date", "month")).join(expected, ["portfolio_id", "date"], "left")
    days = days.join(others, ["portfolio_id", "_month"], "left").join(start, "portfolio_id", "left").fillna(0.0)
    order = Window.partitionBy("portfolio_id").orderBy("date")
    moved = F.sum(F.col("expected_in") - F.col("expected_out") + F.col("other_change")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    days = days.withColumn("projected_cash", F.col("_start") + moved)
    lowest = F.min("projected_cash").over(order.rowsBetween(0, Window.unboundedFollowing))
    return days.select(
        "portfolio_id", "date", "expected_in", "expected_out", "other_change", "projected_cash", F.greatest(lowest, F.lit(0.0)).alias("affordable_usd")
    )


def stable_transaction_id(bank: DataFrame) -> DataFrame:
    """A content hash of the row key: equal across re-imports, distinct per repeat."""
    return bank.select(*ROW_KEY, transaction_id().alias("transaction_id"))


def transaction_id() -> Column:
    return F.sha2(F.to_json(F.struct(*ROW_KEY), {"ignoreNullFields": "false"}), 256)


def record_bank_transactions(bank: DataFrame, entries: DataFrame) -> DataFrame:
    """Appends manually entered rows (``account_id, date, description, amount``) to classified bank rows.

    Existing rows keep their flags.  The account of an entry must exist (its
    portfolio and type are taken from its rows); income is money in, and a
    manual entry is never a transfer.  Entries equal to existing rows, nulls
    included, are numbered after them.
    """
    key = ["account_id", "date", "description", "amount"]
    accounts = bank.select("account_id", "portfolio_id", "account_type").distinct()
    e = entries.join(accounts, "account_id").withColumn("description", clean_description(F.col("description")))
    e = e.withColumn("n", F.row_number().over(Window.partitionBy(*key).orderBy("portfolio_id")))
    last = bank.groupBy(*(F.col(c).alias(f"_{c}") for c in key)).agg(F.max("n").alias("_n"))
    same = [e[c].eqNullSafe(last[f"_{c}"]) for c in key]
    e = e.join(last, same, "left").withColumn("n", (F.coalesce("_n", F.lit(0)) + F.col("n")).cast("int"))
    e = e.withColumn("is_income", F.coalesce(F.col("amount") > 0, F.lit(False))).withColumn("is_transfer", F.lit(False))
    cols = ["portfolio_id", "account_id", "account_type", "date", "description", "amount", "n", "is_income", "is_transfer"]
    return bank.select(*cols).unionByName(e.select(*cols))
