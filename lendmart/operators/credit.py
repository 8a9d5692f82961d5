"""Credit risk metrics by band and borrower profile, and validation of the supplied scores and risk estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc, explode, expr, when

from lendmart.functions.sql import aliased_exprs
from lendmart.operators.frames import join_null_safe
from lendmart.operators.fx import convert_loans, convert_totals
from lendmart.operators.portfolio import ROLLUP_MEASURES, loan_totals
from lendmart.operators.ranking import with_exclusive_running_total
from lendmart.operators.sampling import top_per_group
from lendmart.operators.skew import SALT_COLUMN, with_salt

# Scores and ratios outside these ranges are sentinel values, not measurements.
VALID_SCORE = "fico_score BETWEEN 300 AND 850"
VALID_RATIO = "debt_to_income_ratio BETWEEN 0 AND 100"
COMPLETE_APPLICATION = (
    f"{VALID_SCORE} AND {VALID_RATIO} AND annual_income_usd > 0 AND loan_amount_usd > 0"
)
RESOLVED = "default_flag IN (0, 1)"

# SQL for the lower bound of each loan feature's band; null for sentinel values.
BAND_EXPRS = {
    "fico_score": f"if({VALID_SCORE}, fico_score - fico_score % 20, NULL)",
    "debt_to_income_ratio": f"if({VALID_RATIO}, int(int(debt_to_income_ratio) div 10 * 10), NULL)",
    "loan_amount_usd": "if(loan_amount_usd > 0, int(least(loan_amount_usd div 5000, 8) * 5000), NULL)",
    "annual_income_usd": "if(annual_income_usd > 0, int(least(annual_income_usd div 25000, 8) * 25000), NULL)",
}

_EXPOSURE_BAND_USD = 1000
_RATIO_BANDS_PER_LOG_UNIT = 4096


def band_performance(loans: DataFrame, monthly_rates: DataFrame) -> DataFrame:
    """Compute volume, bad rate and estimated margin per issue year, 20-point FICO band and 10-point DTI band."""
    bands = aliased_exprs(
        fico_band=BAND_EXPRS["fico_score"], dti_band=BAND_EXPRS["debt_to_income_ratio"]
    )
    totals = loan_totals(
        loans,
        "issue_month",
        *bands,
        margin="sum(estimated_revenue_usd - estimated_risk_amount_usd)",
    )
    measures = (
        "loan_count",
        "bad_rate",
        "total_loan_amount_usd",
        "total_loan_amount_aud",
    )
    return (
        convert_totals(totals, monthly_rates)
        .groupBy(expr("year(issue_month) AS issue_year"), "fico_band", "dti_band")
        .agg(
            *aliased_exprs(
                **{name: ROLLUP_MEASURES[name] for name in measures},
                estimated_margin_usd="sum(margin)",
            )
        )
    )


def population_stability(loans: DataFrame) -> DataFrame:
    """Compute the year-over-year population stability index (PSI) per issue year and feature; 0.25 is a major shift.

    Sentinel values get their own band. Additive smoothing of 0.5 is applied to every band present in either year, so
    that a band that is empty in one of them does not make the index infinite.
    """
    stack_args = ", ".join(
        f"'{feature}', {band_sql}" for feature, band_sql in BAND_EXPRS.items()
    )
    banded = loans.filter("issue_month IS NOT NULL").selectExpr(
        "year(issue_month) AS year",
        f"stack({len(BAND_EXPRS)}, {stack_args}) AS (trait, band)",
    )
    counts = banded.groupBy("year", "trait", "band").agg(
        *aliased_exprs(loans="count(*)")
    )
    stacked = counts.selectExpr(
        "*",
        "stack(2, year, loans, 0L, year + 1, 0L, loans) AS (issue_year, now, before)",
    )
    bands = stacked.groupBy("issue_year", "trait", "band").agg(
        *aliased_exprs(now="sum(now)", before="sum(before)")
    )

    def smoothed_share_sql(column: str) -> str:
        return f"({column} + 0.5D) / sum({column} + 0.5D) OVER (PARTITION BY issue_year, trait) AS {column}_share"

    shares = bands.selectExpr(
        "*", smoothed_share_sql("now"), smoothed_share_sql("before")
    )
    yearly_psi = shares.groupBy("issue_year", "trait").agg(
        *aliased_exprs(
            loan_count="sum(now)",
            previous_loan_count="sum(before)",
            stability_index="sum((now_share - before_share) * ln(now_share / before_share))",
        )
    )
    return yearly_psi.filter("loan_count > 0 AND previous_loan_count > 0")


def top_risks(loans: DataFrame, monthly_rates: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each issue month's ``top_n`` loans by estimated risk, with their share of that month's total risk."""
    risk_column = "estimated_risk_amount_usd"
    rated = loans.filter(f"{risk_column} IS NOT NULL")
    top_loans = top_per_group(
        rated, ["issue_month"], [desc(risk_column), asc("loan_key")], top_n
    )
    totals = rated.groupBy("issue_month").agg(
        *aliased_exprs(month_risk=f"sum({risk_column})")
    )
    return join_null_safe(
        convert_loans(top_loans, monthly_rates), totals, ["issue_month"]
    ).selectExpr(
        "issue_month",
        "position",
        "loan_key",
        risk_column,
        "estimated_risk_amount_aud",
        f"try_divide(double({risk_column}), double(month_risk)) AS risk_share",
    )


def add_profile_history(loans: DataFrame) -> DataFrame:
    """For each loan, compute the volume and outcomes of earlier loans with the same borrower profile.

    To avoid skew, the window runs over one pre-aggregated row per profile and date, and the result is joined back on a
    salted key. This keeps a hot profile, or a hot month within a profile, from overloading a single task.
    """
    keys = ["borrower_profile_key", "issue_month"]
    salted = with_salt(loans, "loan_key")
    totals = loan_totals(
        salted.dropna(subset=keys), *keys, stripes=f"collect_set({SALT_COLUMN})"
    )
    prior_window = (
        "OVER (PARTITION BY borrower_profile_key ORDER BY unix_date(issue_month)"
        " RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    history_exprs = {
        "prior_loans": f"coalesce(sum(loan_count) {prior_window}, 0)",
        "prior_amount_usd": f"coalesce(sum(total_loan_amount_usd) {prior_window}, 0)",
        "prior_bad_rate": f"try_divide(sum(bad_loans) {prior_window}, sum(resolved_loans) {prior_window})",
        "previous_issue_month": f"max(issue_month) {prior_window}",
    }
    history = totals.select(
        *keys, "stripes", *aliased_exprs(**history_exprs)
    ).withColumn(SALT_COLUMN, explode("stripes"))
    return salted.join(history.hint("merge"), [*keys, SALT_COLUMN], "left").select(
        "loan_key", *history_exprs
    )


def concentration(loans: DataFrame) -> DataFrame:
    """Compute each year's lending concentration across borrower profiles: top shares, HHI and Gini coefficient."""
    valid_loans = loans.filter(
        "issue_month IS NOT NULL AND borrower_profile_key IS NOT NULL AND loan_amount_usd > 0"
    )
    # Make the year non-nullable so that the join infers no filter on one branch and both branches reuse one shuffle.
    exposures = valid_loans.groupBy(
        expr("coalesce(year(issue_month), 0) AS issue_year"), "borrower_profile_key"
    ).agg(*aliased_exprs(exposure="sum(loan_amount_usd)"))
    top_exposures = top_per_group(
        exposures, ["issue_year"], [desc("exposure"), asc("borrower_profile_key")], 10
    )
    top_stats = top_exposures.groupBy("issue_year").agg(
        *aliased_exprs(
            top_profile_key="min_by(borrower_profile_key, position)",
            top="max(exposure)",
            top10="sum(exposure)",
        )
    )
    yearly_stats = _aggregate_exposure_stats(exposures).join(top_stats, "issue_year")
    return yearly_stats.selectExpr(
        "issue_year",
        "profiles",
        "total AS total_amount_usd",
        "top_profile_key",
        "double(top) / double(total) AS top_share",
        "double(top10) / double(total) AS top10_share",
        "squares / pow(double(total), 2) AS hhi",
        "double(differences) / (profiles * double(total)) AS gini",
    )


def _aggregate_exposure_stats(exposures: DataFrame) -> DataFrame:
    """Compute each year's profile count, total exposure, sum of squares and sum of pairwise absolute differences.

    In sorted order, an exposure is added once for each smaller one and subtracted once for each larger one, which
    avoids a self-join. This is applied first within fixed-width bands and then across them. A band has at most 100,000
    distinct amounts in cents, which bounds the number of rows that one task sorts.
    """

    def merge_partials(
        partials: DataFrame, keys: list[str], order_by: str
    ) -> DataFrame:
        partition_by = f"PARTITION BY {', '.join(keys)}"
        running_count = f"sum(profiles) OVER ({partition_by} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
        rank_weight = expr(
            f"2 * {running_count} - profiles - sum(profiles) OVER ({partition_by})"
        )
        sums = {name: f"sum({name})" for name in ("profiles", "total", "squares")}
        grouped = partials.withColumn("smaller_minus_larger", rank_weight).groupBy(
            *keys
        )
        return grouped.agg(
            *aliased_exprs(
                **sums, differences="sum(differences + total * smaller_minus_larger)"
            )
        )

    exposure_counts = exposures.groupBy("issue_year", "exposure").agg(
        *aliased_exprs(profiles="count(*)")
    )
    partials = exposure_counts.selectExpr(
        "*",
        f"exposure div {_EXPOSURE_BAND_USD} AS band",
        "exposure * profiles AS total",
        "pow(double(exposure), 2) * profiles AS squares",
        "0 AS differences",
    )
    return merge_partials(
        merge_partials(partials, ["issue_year", "band"], "exposure"),
        ["issue_year"],
        "band",
    )


def score_discrimination(loans: DataFrame) -> DataFrame:
    """Compute exact AUC and KS per issue year for low scores predicting default, from at most 551 per-score counts."""
    scored = loans.filter(f"issue_month IS NOT NULL AND {VALID_SCORE} AND {RESOLVED}")
    score_counts = scored.groupBy(
        expr("year(issue_month) AS issue_year"), "fico_score"
    ).agg(
        *aliased_exprs(
            bad="count_if(default_flag = 1)", good="count_if(default_flag = 0)"
        )
    )
    year_window = "OVER (PARTITION BY issue_year)"
    running_window = "OVER (PARTITION BY issue_year ORDER BY fico_score)"
    cumulative_shares = score_counts.selectExpr(
        "*",
        f"try_divide(sum(bad) {running_window}, sum(bad) {year_window}) AS bad_share",
        f"try_divide(sum(good) {running_window}, sum(good) {year_window}) AS good_share",
        f"sum(bad) {running_window} - bad / 2 AS bad_below",
    )
    return cumulative_shares.groupBy("issue_year").agg(
        *aliased_exprs(
            bad_loans="sum(bad)",
            good_loans="sum(good)",
            auc="try_divide(sum(good * bad_below), double(sum(bad)) * sum(good))",
            ks="max(abs(bad_share - good_share))",
        )
    )


def risk_backtest(loans: DataFrame) -> DataFrame:
    """Summarise the outcomes of resolved loans by exact decile of estimated risk per dollar (decile 1 is the lowest).

    To avoid a global sort, a first pass counts loans in narrow ratio bands, of which there are at most 350,000.
    Individual loans are then sorted only within the bands that span a decile boundary (at most nine).
    """
    rated = loans.filter(
        f"{RESOLVED} AND loan_amount_usd > 0 AND estimated_risk_amount_usd IS NOT NULL"
    )
    banded = rated.selectExpr(
        "*", "round(estimated_risk_amount_usd / loan_amount_usd, 6) AS ratio"
    ).selectExpr(
        "*",
        f"floor(sign(double(ratio)) * log1p(abs(double(ratio))) * {_RATIO_BANDS_PER_LOG_UNIT}) AS band",
    )
    loan_count, boundary_bands = _find_decile_boundary_bands(banded)
    is_boundary = col("band").isin(boundary_bands)
    sort_keys = {
        name: when(is_boundary, col(name)).alias(f"cut_{name}")
        for name in ("ratio", "loan_key")
    }
    partials = banded.groupBy("band", *sort_keys.values()).agg(
        *aliased_exprs(
            loans="count(*)",
            bad="sum(default_flag)",
            min_ratio="min(ratio)",
            max_ratio="max(ratio)",
            amount="sum(loan_amount_usd)",
            risk="sum(estimated_risk_amount_usd)",
            defaulted="sum(if(default_flag = 1, loan_amount_usd, 0))",
        )
    )
    cumulative = with_exclusive_running_total(
        partials, ["band", "cut_ratio", "cut_loan_key"], col("loans")
    )
    return cumulative.groupBy(
        expr(f"int(1 + 10 * total_before div {max(loan_count, 1)}) AS decile")
    ).agg(
        *aliased_exprs(
            loan_count="sum(loans)",
            min_ratio="double(min(min_ratio))",
            max_ratio="double(max(max_ratio))",
            bad_rate="sum(bad) / sum(loans)",
            estimated_risk_share="double(sum(risk)) / double(sum(amount))",
            defaulted_amount_share="double(sum(defaulted)) / double(sum(amount))",
        )
    )


def _find_decile_boundary_bands(banded: DataFrame) -> tuple[int, list[int]]:
    """Return the loan count and the bands that span two or more deciles."""
    counts = banded.groupBy("band").agg(*aliased_exprs(loans="count(*)"))
    cumulative = counts.selectExpr(
        "*", "sum(loans) OVER (ORDER BY band) AS through", "sum(loans) OVER () AS total"
    )
    is_boundary = "10 * (through - loans) div total <> 10 * (through - 1) div total"
    return tuple(
        cumulative.selectExpr(
            "coalesce(sum(loans), 0)",
            f"collect_list(band) FILTER (WHERE {is_boundary})",
        ).first()
    )
