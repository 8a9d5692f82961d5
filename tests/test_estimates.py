"""Test that sketches stay within their error bounds and that sampling is uniform and deterministic."""

import math
from collections import Counter

import pytest

from lendmart import crosscheck
from lendmart.operators import sampling, sketches
from lendmart.plans import quality
from tests.support import run_duckdb_query, compute_expected, rows


def near(count):
    return pytest.approx(count, abs=max(2, 0.05 * count) if count else 0)


def test_column_profile(spark, small_dir):
    exact = run_duckdb_query(
        small_dir,
        f"""SELECT table_name, column_name, count(*), count(*) FILTER (coalesce(value, '') = ''), count(DISTINCT value)
            FROM ({crosscheck.render_statement("input_values")})
            WHERE table_name = 'loans' OR table_name LIKE 'raw%' GROUP BY ALL""",
    )
    assert rows(quality.approx_column_profile(spark, small_dir)) == [
        (*row[:4], near(row[4])) for row in rows(exact)
    ]


def test_approx_distinct_is_accurate_from_low_to_high_cardinality(spark):
    counts = [1, 2, 40, 41, 700, 9000, 16_384, 50_000, 400_000]
    df = spark.range(400_000).selectExpr(
        *(f"string(id % {count}) AS of_{count}" for count in counts)
    )
    estimates = dict(
        rows(sketches.profile_columns(df).select("column_name", "approx_distinct"))
    )
    assert estimates == {f"of_{count}": near(count) for count in counts}


def test_quantiles(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    metrics = "COLUMNS(['loan_amount_usd', 'loan_amount_aud', 'annual_income_usd', 'debt_to_income_ratio'])"
    exact = run_duckdb_query(
        data_dir,
        f"""SELECT year(issue_month), metric, list(value::DOUBLE ORDER BY value::DOUBLE)
            FROM (SELECT issue_month, {metrics}::VARCHAR FROM ({crosscheck.render_statement("loans_in_aud")}))
            UNPIVOT (value FOR metric IN ({metrics})) GROUP BY ALL""",
    )
    values_by_group = {
        (year, metric): sorted_values for year, metric, sorted_values in rows(exact)
    }
    estimates = rows(quality.approx_loan_quantiles(spark, data_dir))
    assert [row[:3] for row in estimates] == [
        (*group, p) for group in values_by_group for p in sketches.PERCENTILES
    ]
    for year, metric, p, n, estimate in estimates:
        sorted_values = values_by_group[year, metric]
        assert n == len(sorted_values)
        low = max(math.floor(n * (p - 0.5) / 100), 1)
        high = math.ceil(n * (p + 0.5) / 100)
        assert sorted_values[low - 1] <= estimate <= sorted_values[high - 1]


def test_active_profiles(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    exact = run_duckdb_query(
        data_dir,
        """WITH lent AS (
               SELECT date_trunc('month', issue_month)::DATE AS month, borrower_profile_key AS profile FROM loans
               WHERE issue_month IS NOT NULL AND profile IS NOT NULL)
           SELECT DISTINCT month, count(*) OVER (PARTITION BY month), count(DISTINCT profile) OVER (PARTITION BY month),
                  count(DISTINCT profile) OVER (ORDER BY month RANGE INTERVAL 11 MONTH PRECEDING),
                  count(DISTINCT profile) OVER (ORDER BY month)
           FROM lent""",
    )
    expected = [(*row[:2], *map(near, row[2:])) for row in rows(exact)]
    assert rows(quality.approx_active_profiles(spark, data_dir)) == expected


def test_finds_frequent_profiles_when_cardinality_exceeds_sketch_capacity(spark):
    profile_expr = "CASE WHEN id < 1000 THEN -1 WHEN id >= 199501 THEN -2 WHEN id % 3 = 0 THEN -3 ELSE id END"
    loans = spark.range(0, 200_000, 1, 7).selectExpr(
        f"{profile_expr} AS borrower_profile_key"
    )
    heavy_hitters = rows(
        sketches.find_frequent_profiles(
            loans.union(spark.range(5000).selectExpr("bigint(NULL)"))
        )
    )
    assert heavy_hitters == [
        (-3, pytest.approx(66_167, abs=500), 200_000),
        (-1, pytest.approx(1000, abs=500), 200_000),
    ]


def test_loan_sample_is_subset_of_fact_table(spark, small_dir):
    sample = rows(quality.sample_enriched_loans(spark, small_dir))
    assert len(set(sample)) == 20 and set(sample) <= set(
        rows(compute_expected(small_dir, "loans_in_aud"))
    )
    assert sample != rows(quality.sample_enriched_loans(spark, small_dir, seed=1))


def test_period_and_value_samples_are_subsets_of_source_tables(spark, small_dir):
    raw_sql = crosscheck.render_statement("raw_rows")
    for plan, column, sample_size in (
        (quality.sample_periods, "time_period", 8),
        (quality.coercion_preview, "obs_value", 5),
    ):
        candidates = rows(
            run_duckdb_query(
                small_dir, f"SELECT DISTINCT table_name, {column} FROM ({raw_sql})"
            )
        )
        sample = {row[:2] for row in rows(plan(spark, small_dir))}
        distinct_counts = Counter(table for table, _ in candidates)
        assert sample <= set(candidates)
        assert Counter(table for table, _ in sample) == {
            table: min(count, sample_size) for table, count in distinct_counts.items()
        }


def test_sample_distinct_is_uniform_and_ignores_order_and_duplicates(spark):
    unique = spark.range(10_000)
    skewed = unique.union(spark.range(50_000).selectExpr("id % 3")).repartition(7)
    sample = rows(sampling.sample_distinct(unique, "id", 1000))
    assert sample == rows(sampling.sample_distinct(skewed, "id", 1000))
    assert all(
        60 < count < 140
        for count in Counter(value // 1000 for (value,) in sample).values()
    )
