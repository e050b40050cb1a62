"""Evaluate models on held-out rows and check for label leakage."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, when

from ledgerspark.models import (
    account_codes,
    anomalies,
    bad_debt,
    column_roles,
    forecast,
    segments,
)
from ledgerspark.operators.uploads import detect_columns
from ledgerspark.queries import estimates, quality
from ledgerspark.queries.receivables_sql import MONTH_END_VERSIONS
from ledgerspark.queries.terms_sql import (
    IS_OPEN,
    IS_REVENUE,
    MONTH,
    bucket,
    mean,
    total,
)
from ledgerspark.sources.datasets import read_dataset
from tests.comparison import assert_same_rows, fetch_sql_rows
from tests.helpers import invoices, postings, values


def test_account_suggestions_meet_minimum_accuracy(spark, small_data):
    rows = estimates.suggest_account_code(spark, small_data).collect()
    assert all(0 <= row.confidence <= 1 for row in rows)
    assert np.mean([row.suggested_code == row.account_code for row in rows]) > 0.55


def test_suggestions_use_history_and_ignore_stored_code(spark):
    history_df = postings(spark, ("2025-01-01", "5000", 9, 0), description="rent")
    new_df = postings(spark, ("2025-08-01", "1", 0, 0), ("2025-08-01", "2", 0, 0))
    for train_df, expected in [
        (history_df, ("5000", 1.0)),
        (history_df.limit(0), (None, None)),
    ]:
        suggestions = account_codes.suggest_account_codes(train_df, new_df).collect()
        assert [row[2:] for row in suggestions] == [expected] * 2


def test_suggestions_cover_large_chart_of_accounts(spark):
    ledger_df = spark.range(140_000).selectExpr(
        "id AS posting_id",
        "string(id) AS account_code",
        "'rent ' || translate(string(id), '0123456789', 'abcdefghij') AS description",
        "'Sales' AS department",
        "9.5 AS debit",
        "0.0 AS credit",
    )
    sample_df = ledger_df.where("posting_id % 70 = 0")
    rows = account_codes.suggest_account_codes(ledger_df, sample_df).collect()
    assert [row.suggested_code == row.account_code for row in rows] == [True] * 2000


def debits(spark, rows):
    """Build fixed-amount debit postings from (account, description, department) tuples."""
    schema = (
        "posting_id long, account_code string, description string, department string"
    )
    ledger_df = spark.createDataFrame(
        [(index, *row) for index, row in enumerate(rows)], schema
    )
    return ledger_df.withColumns({"debit": lit(9.5), "credit": lit(0.0)})


def test_suggestions_distinguish_accounts_by_token_combination(spark):
    tokens = [letter * 3 for letter in "abcdefghijklmnopqrst"]
    ledger_df = debits(
        spark, [(f"{text}-{dept}", text, dept) for text in tokens for dept in tokens]
    )
    rows = account_codes.suggest_account_codes(ledger_df, ledger_df).collect()
    assert sum(row.suggested_code == row.account_code for row in rows) == 400
    # Each matching token multiplies the likelihood by 11: 1 account matches both, 38 one, 361 neither.
    assert [row.confidence for row in rows] == pytest.approx(
        [121 / (121 + 38 * 11 + 361)] * 400
    )


@pytest.mark.parametrize("common_above", [0, 32, 1000])
def test_suggestions_match_brute_force_naive_bayes(spark, monkeypatch, common_above):
    monkeypatch.setattr(account_codes, "COMMON_CLUE_ACCOUNTS", common_above)
    rng = np.random.default_rng(0)
    tokens = [letter * 3 for letter in "abcdefghijklmnopqrstuvwxyz"]
    samples = [
        [tokens[i % 26] for i in rng.zipf(1.5, rng.integers(2, 6))] for _ in range(500)
    ]
    rows = [
        (str(rng.integers(100, 160)), " ".join(sample[1:]), sample[0])
        for sample in samples
    ]
    rows.append(("100", "unheard", "nowhere"))
    feature_sets = [
        {*text.split(), dept.upper(), "side", "size", "any"} for _, text, dept in rows
    ]
    counts_by_account = defaultdict(Counter)
    vocab = set().union(*feature_sets[:400])
    for row, features in zip(rows[:400], feature_sets, strict=False):
        counts_by_account[row[0]].update(features)

    suggestions_df = account_codes.suggest_account_codes(
        debits(spark, rows[:400]), debits(spark, rows)
    )
    for row, features in zip(
        sorted(suggestions_df.collect()), feature_sets, strict=True
    ):
        scores = {
            code: counts["any"]
            * np.prod(
                [
                    (counts[f] + 0.1) / (counts.total() + 0.1 * len(vocab))
                    for f in features & vocab
                ]
            )
            for code, counts in counts_by_account.items()
        }
        max_score = max(scores.values())
        assert row.suggested_code == min(
            code for code in scores if scores[code] > max_score * (1 - 1e-10)
        )
        assert row.confidence == pytest.approx(max_score / sum(scores.values()))


@pytest.mark.parametrize(
    ("folder", "least"), [("small_data", 0.65), ("medium_data", 0.72)]
)
def test_bad_debt_risk_meets_minimum_auc(spark, request, folder, least):
    data_dir = request.getfixturevalue(folder)
    matured_df = read_dataset(spark, data_dir, "ar_invoices").where(
        "invoice_date < '2025-07-01'"
    )
    rows = (
        estimates.bad_debt_risk(spark, data_dir)
        .join(matured_df, "invoice_id", "semi")
        .collect()
    )
    unpaid, paid = (
        np.array([r.risk for r in rows if r.unpaid is label]) for label in (True, False)
    )
    assert (np.sign(unpaid[:, None] - paid).mean() + 1) / 2 > least


def test_bad_debt_risk_handles_unknown_customers_without_label_leakage(spark):
    history_df = invoices(
        spark, *[("2024-01-01", "Slow Ltd", 1, "Written Off")] * 3
    ).union(invoices(spark, *[("2024-01-01", "Prompt", 1, "Paid")] * 3))
    cases = [("SLOW", "Paid"), ("Slow", "Open"), (None, "Void"), ("Prompt", None)]
    new_df = invoices(
        spark, *[("2025-01-01", name, 1, status) for name, status in cases]
    )
    risk_df = bad_debt.bad_debt_risk(history_df, new_df)
    slow_paid, slow_open, unknown, prompt = values(risk_df, "risk", "invoice_id")
    assert 1 > slow_paid == slow_open > unknown > prompt > 0
    assert (
        values(
            bad_debt.bad_debt_risk(history_df.limit(0), new_df), "risk", "invoice_id"
        )
        == [0.5] * 4
    )


@pytest.mark.parametrize("folder", ["small_data", "awkward_data"])
def test_write_off_probabilities_match_fixed_point_iteration(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    state_sql = f"""CASE WHEN {IS_OPEN} THEN {bucket("month_end - invoice_date")}
                     WHEN status = 'Written Off' THEN 'lost' ELSE 'closed' END"""
    sequences_sql = f"""SELECT list({state_sql} ORDER BY month_end) FROM ({MONTH_END_VERSIONS})
                GROUP BY invoice_number"""
    transitions = defaultdict(Counter)
    for (states,) in fetch_sql_rows(data_dir, sequences_sql):
        for src, dst in zip(states, states[1:], strict=False):
            if src.endswith("Days"):
                transitions[src][dst] += 1
    probabilities = Counter(lost=1.0)
    for _ in range(5000):
        for src, counts in transitions.items():
            probabilities[src] = (
                sum(probabilities[state] * n for state, n in counts.items())
                / counts.total()
            )
    expected = [
        (src, counts.total(), probabilities[src]) for src, counts in transitions.items()
    ]
    assert_same_rows(estimates.write_off_outlook(spark, data_dir).collect(), expected)


def test_permanently_open_invoices_have_zero_write_off_probability(spark):
    month_ends = explode(lit([date(2026, 1, 31), date(2026, 2, 28)]))
    versions_df = invoices(spark, ("2020-01-01", "A", 1, "Open")).withColumn(
        "month_end", month_ends
    )
    assert bad_debt.estimate_write_off_probabilities(versions_df).collect() == [
        ("90+ Days", 1, 0.0)
    ]


def test_forecast_beats_trailing_average_baseline(spark, medium_data):
    rows = estimates.revenue_forecast(spark, medium_data).collect()
    actual, baseline, predicted = np.array([row[2:] for row in rows], dtype=float).T
    assert 0.8 < predicted.sum() / actual.sum() < 1.2
    assert np.abs(predicted - actual).sum() < 0.9 * np.abs(baseline - actual).sum()


@pytest.mark.parametrize("start", [date(2024, 7, 1), date(2025, 1, 1)])
def test_forecast_beats_baseline_with_shorter_history(spark, medium_data, start):
    ledger_df = read_dataset(spark, medium_data, "gl_postings")
    rows = forecast.revenue_forecast(ledger_df, start).collect()
    actual, baseline, predicted = np.array([row[2:] for row in rows], dtype=float).T
    assert np.abs(predicted - actual).sum() < 0.9 * np.abs(baseline - actual).sum()


def test_forecast_is_robust_to_amount_and_date_outliers(spark):
    typical = [(f"2025-0{month}-15", "4000", 0, 100) for month in (4, 5, 6)] * 20
    outliers = [("2025-04-15", "4000", 0, 10_000), ("2024-05-15", "4000", 0, 100)]
    forecast_df = forecast.revenue_forecast(
        postings(spark, *typical[1:], *outliers), date(2025, 7, 1)
    )
    assert values(forecast_df, "forecast_revenue", "month") == pytest.approx([2000] * 6)


def test_forecast_actuals_and_baselines_match_sql(spark, awkward_data):
    quarter_total = total("credit", f"{MONTH} BETWEEN '2025-04' AND '2025-06'")
    expected_sql = f"""
        SELECT department, ahead, {total("credit", f"{MONTH} = ahead")}, {mean(quarter_total, "3")}
        FROM (SELECT *, printf('2025-%02d', unnest(range(7, 13))) AS ahead FROM gl_postings)
        WHERE {IS_REVENUE} GROUP BY ALL HAVING min(posting_date) < '2025-07-01'"""
    rows = estimates.revenue_forecast(spark, awkward_data).collect()
    assert_same_rows(
        [row[:4] for row in rows], fetch_sql_rows(awkward_data, expected_sql)
    )
    assert all(row.forecast_revenue >= 0 for row in rows)


def test_forecast_extrapolates_short_flat_history_and_ignores_future_data(spark):
    history = [(f"2025-0{month}-15", "4000", 0, 100) for month in (4, 5, 6)]
    ledger_df = postings(spark, *history, ("2025-08-01", "4000", 0, 9999))
    forecast_df = forecast.revenue_forecast(ledger_df, date(2025, 7, 1))
    assert values(forecast_df, "forecast_revenue", "month") == pytest.approx([100] * 6)
    dormant_df = forecast.revenue_forecast(ledger_df, date(2030, 1, 1))
    assert values(dormant_df, "forecast_revenue", "month") == [0] * 6


@pytest.mark.parametrize("folder", ["tiny_data", "small_data", "medium_data"])
def test_segments_have_low_within_cluster_variance(spark, request, folder):
    customers = estimates.customer_segments(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    features = np.column_stack(
        [
            np.log(customers.invoice_count),
            np.log1p(customers.mean_amount),
            customers.open_share,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = customers.segment.to_numpy() - 1
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.55 * (features**2).sum()
    )


def test_identical_customers_share_a_segment(spark):
    invoices_df = invoices(
        spark, *[("2025-01-01", name, "0.10", "Paid") for name in "ABC"]
    )
    assert values(
        segments.customer_segments(invoices_df), "segment", "customer_name"
    ) == [1, 1, 1]


def test_injected_anomalies_rank_in_top_one_percent(spark, small_data):
    # Synthetic anomalies: a missing decimal point and a sale posted to the payroll account.
    injected = {
        "amount": postings(
            spark, ("2025-03-04", "5400", 780000, 0), description="Toner And Paper"
        ),
        "wording": postings(
            spark, ("2025-03-04", "5000", 0, 1700), description="Milestone Billed"
        ),
    }
    ledger_df = read_dataset(spark, small_data, "gl_postings")
    for index, anomaly_df in enumerate(injected.values(), start=1):
        ledger_df = ledger_df.union(anomaly_df.withColumn("posting_id", lit(-index)))
    rows_by_id = {
        row.posting_id: row
        for row in anomalies.unusual_posting_scores(ledger_df).collect()
    }
    assert sorted(row.position for row in rows_by_id.values()) == list(
        range(1, ledger_df.count() + 1)
    )
    for index, reason in enumerate(injected, start=1):
        assert rows_by_id[-index].position < len(rows_by_id) / 100
        assert rows_by_id[-index].main_reason == reason


def test_every_edge_case_posting_gets_an_anomaly_score(
    spark, awkward_data, as_if_large
):
    rows = estimates.unusual_posting_scores(spark, awkward_data).collect()
    assert len(rows) == read_dataset(spark, awkward_data, "gl_postings").count()
    assert all(row.score >= 0 for row in rows)


def test_column_inference_recovers_held_out_overrides(spark, medium_data):
    uploads_df = read_dataset(spark, medium_data, "uploads")
    is_held_out = col("upload_id") % 4 == 0
    masked_columns = {
        name: when(~is_held_out, col(name)) for name in ("gl_overrides", "ar_overrides")
    }
    proposals_df = column_roles.infer_columns_from_values(
        uploads_df.withColumns(masked_columns),
        read_dataset(spark, medium_data, "upload_lines"),
    )
    mappings_df = detect_columns(uploads_df, "gl").union(
        detect_columns(uploads_df, "ar")
    )
    labels_df = mappings_df.where(
        is_held_out & (col("matched_by") == "override")
    ).selectExpr("upload_id", "field", "position AS answer")
    rows = proposals_df.join(labels_df, ["upload_id", "field"]).collect()
    mismatches = [row for row in rows if row.position != row.answer]
    assert len(mismatches) > 100
    recovered = [
        row.needs_review and row.proposed_position == row.answer for row in mismatches
    ]
    assert np.mean(recovered) > 0.85


def test_recovered_posting_dates_shortly_precede_arrival(spark, small_data):
    recovered_df = quality.parse_free_form_dates(spark, small_data).where(
        "dataset = 'gl_export'"
    )
    arrivals_df = read_dataset(spark, small_data, "gl_export").select(
        "line_id", "received_at"
    )
    rows = recovered_df.join(arrivals_df, "line_id").collect()
    lag_days = [(row.received_at.date() - row.posting_date).days for row in rows]
    assert {row.date_style for row in rows} == {"year first", "day first"}
    assert min(lag_days) >= 0 and np.median(lag_days) < 10
