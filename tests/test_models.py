"""Tests for the models against brute-force reference implementations and holdout data."""

import math
from collections import Counter
from decimal import Decimal
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mailyield import jobs
from mailyield.functions.dates import timestamp_ntz_lit
from mailyield.models.revenue import forecast_plans
from mailyield.operators.trailing import filter_upcoming
from mailyield.sources.readers import load_tables
from mailyield.sources.schemas import ACCOUNTS, OFFERS, PLANNED_SENDS, SENDS
from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_same_rows, collect_rows
from tests.tables import (
    make_account,
    ago,
    make_losing_send,
    make_offer,
    make_plan,
    send,
)

CUTOFF = ago(14)


def read_sends(source: str) -> pd.DataFrame:
    return pd.read_parquet(f"{source}/sends.parquet")


@pytest.fixture(params=["sample", "awkward"])
def source(request):
    return request.getfixturevalue(request.param)


def test_click_factors_match_reference_fit(spark, source):
    sends = read_sends(source).dropna(subset=["dp_pub", "offer_id"])
    sends = sends[
        (sends.send_ts >= ago(365)) & (sends.delivered > 0) & (sends.clicks >= 0)
    ]
    keys = {"offer": sends.offer_id.astype("int64").astype(str), "list": sends.dp_pub}
    baseline = sends.delivered * sends.clicks.sum() / sends.delivered.sum()
    factors, other_factor = {}, 1
    for _ in range(10):
        for kind, key in keys.items():
            observed = sends.clicks.groupby(key).sum()
            expected = (baseline * other_factor).groupby(key).sum()
            factors[kind] = (1 + observed) / (1 + expected)
            other_factor = key.map(factors[kind])
    expected = [
        (kind, name, drops, factors[kind][name])
        for kind, key in keys.items()
        for name, drops in Counter(key).items()
    ]
    assert_same_rows(jobs.list_offer_click_factors(spark, source).collect(), expected)


def test_revenue_model_beats_flat_rate_baseline_on_holdout(spark, sample):
    result = jobs.send_revenue_model(spark, sample).toPandas()
    actual = result.revenue.astype(float)
    model_error, baseline_error = (
        (result[column] - actual).abs().sum()
        for column in ("predicted_revenue", "baseline_revenue")
    )
    assert len(result) > 1000
    assert model_error <= 0.7 * baseline_error


def test_revenue_model_predicts_every_holdout_send(spark, awkward):
    sends = (
        read_sends(awkward).dropna(subset=["send_ts", "revenue"]).query("delivered > 0")
    )
    train = sends[sends.send_ts < CUTOFF]
    flat_rate = float(train.revenue.sum()) / train.delivered.sum()
    result = jobs.send_revenue_model(spark, awkward).collect()
    assert len(result) == len(sends) - len(train)
    for row in result:
        assert math.isfinite(row.predicted_revenue)
        assert row.baseline_revenue == pytest.approx(row.delivered * flat_rate)


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (
            jobs.send_revenue_model,
            ["send_ts", "dp_pub", "offer_id", "predicted_revenue"],
        ),
        (jobs.offer_loss_early_warning, ["offer_id", "risk"]),
    ],
)
def test_holdout_outcomes_do_not_leak_into_predictions(
    spark, awkward, tables, job, columns
):
    overrides = {
        "revenue": Decimal(777),
        "clicks": 1,
        "opens": 2,
        "opportunity_cost": 3,
    }
    modified_sends = [
        (
            row | {name: value for name, value in overrides.items() if name in row}
            if row.get("send_ts", ago(99)) >= CUTOFF
            else row
        )
        for row in generate_edge_case_tables()["sends"]
    ]
    before = job(spark, awkward)
    after = job(spark, tables(sends=modified_sends))
    assert_same_rows(collect_rows(after, *columns), collect_rows(before, *columns))


def test_forecasts_generalize_to_unseen_list_offer_pairs(spark, tables):
    def make_sends(dp_pub, offer_id, ecpm, delivered):
        row = send(dp_pub=dp_pub, offer_id=offer_id, delivered=delivered)
        return [row | {"revenue": ecpm * delivered // 1000}] * 40

    cases = {
        "mailed before": make_plan(),
        "new to this list": make_plan(offer_id=2),
        "new offer": make_plan(offer_id=3),
        "nothing known": make_plan(dataset=None, offer_id=None, creative_type=None),
        "past": make_plan(scheduled_ts=ago(1)),
    }
    source = tables(
        sends=[
            *make_sends("S_7", offer_id=1, ecpm=2, delivered=1000),
            *make_sends("big", offer_id=1, ecpm=2, delivered=9000),
            *make_sends("big", offer_id=2, ecpm=8, delivered=9000),
        ],
        offers=[
            make_offer(),
            make_offer(offer_id=2, vertical="Solar"),
            make_offer(offer_id=3, vertical="Solar"),
        ],
        accounts=[make_account()],
        planned_sends=[row | {"drop_slot": name} for name, row in cases.items()],
    )
    expected = {
        "mailed before": (1000, 2, True),
        "new to this list": (1000, 8, True),
        "new offer": (1000, 8, False),
        "nothing known": (19_000 / 3, 92 / 19, False),
    }
    forecast = jobs.planned_send_revenue_forecast(spark, source).collect()
    assert sorted(row.drop_slot for row in forecast) == sorted(expected)
    for row in forecast:
        delivered, ecpm, known_offer = expected[row.drop_slot]
        predicted = (row.predicted_delivered, row.predicted_ecpm, row.predicted_revenue)
        assert predicted == pytest.approx(
            (delivered, ecpm, delivered * ecpm / 1000), rel=0.06
        )
        assert row.known_offer == known_offer


def test_lost_offers_have_higher_risk_scores(spark, sample):
    result = jobs.offer_loss_early_warning(spark, sample).toPandas()
    positives = result.risk[result.lost].to_numpy()
    negatives = result.risk[~result.lost].to_numpy()
    assert min(len(positives), len(negatives)) >= 30
    assert (positives[:, None] > negatives).mean() >= 0.85


def test_warnings_cover_active_offers_with_correct_labels(spark, source):
    sends = read_sends(source)
    prior_drops = (
        sends[(sends.send_ts >= ago(44)) & (sends.send_ts < CUTOFF)]
        .groupby("offer_id")
        .size()
    )
    metrics = ["revenue", "delivered", "opportunity_cost"]
    holdout = (
        sends[sends.send_ts >= CUTOFF].groupby("offer_id")[metrics].sum().astype(float)
    )
    lost = (holdout.revenue * 1000 / holdout.delivered < 1) & (
        holdout.opportunity_cost < -1000
    )
    result = jobs.offer_loss_early_warning(spark, source)
    expected = [
        (key, drops, bool(lost.get(key, False))) for key, drops in prior_drops.items()
    ]
    assert collect_rows(result, "offer_id", "prior_drops", "lost") == expected
    assert all(0 <= risk <= 1 for (risk,) in collect_rows(result, "risk"))


def test_all_offers_get_same_low_risk_without_past_losses(spark, tables):
    sends = [send(offer_id=n, send_ts=ago(age)) for n in (1, 2) for age in (20, 40)] + [
        make_losing_send()
    ]
    result = jobs.offer_loss_early_warning(spark, tables(sends=sends))
    assert collect_rows(result) == [(1, 2, 0.25, True), (2, 2, 0.25, False)]


def test_live_warnings_include_latest_send_and_handle_extreme_losses(spark, tables):
    sends = [send(offer_id=3)]
    for age in range(1, 100, 7):
        sends += [make_losing_send(send_ts=ago(age), opportunity_cost=-(10**13))]
        sends += [send(send_ts=ago(age), offer_id=2)]
    result = jobs.offer_loss_early_warning(spark, tables(sends=sends), live=True)
    risks = dict(collect_rows(result, "offer_id", "risk"))
    assert result.columns == ["offer_id", "prior_drops", "risk"]
    assert risks[1] > 0.9 and risks[2] < 0.1 and risks[3] < 0.5


def get_untried_and_later_pairs(source: str) -> tuple[set, set]:
    sends = read_sends(source).dropna(subset=["send_ts", "dp_pub", "offer_id"])
    train = sends[sends.send_ts < CUTOFF]
    holdout = sends[sends.send_ts >= CUTOFF]
    active = train[train.send_ts >= ago(44)]
    candidates = {
        (dp_pub, offer_id)
        for dp_pub in set(active.dp_pub)
        for offer_id in set(active.offer_id)
    }
    train_pairs, holdout_pairs = (
        set(zip(df.dp_pub, df.offer_id, strict=True)) for df in (train, holdout)
    )
    return candidates - train_pairs, holdout_pairs


def test_recommends_up_to_five_untried_offers_per_active_list(spark, source):
    untried, _ = get_untried_and_later_pairs(source)
    recs = jobs.list_offer_recommendations(spark, source).toPandas().sort_values("pick")
    assert set(zip(recs.dp_pub, recs.offer_id, strict=True)) <= untried
    assert not recs.duplicated(["dp_pub", "offer_id"]).any()
    for dp_pub, untried_count in Counter(dp_pub for dp_pub, _ in untried).items():
        list_recs = recs[recs.dp_pub == dp_pub]
        assert list_recs["pick"].tolist() == list(range(1, min(untried_count, 5) + 1))
        assert (
            list_recs.score.is_monotonic_decreasing
            and np.isfinite(list_recs.score).all()
        )


def test_recommendation_precision_beats_random_baseline(spark, sample):
    untried, holdout_pairs = get_untried_and_later_pairs(sample)
    recs = set(
        collect_rows(
            jobs.list_offer_recommendations(spark, sample), "dp_pub", "offer_id"
        )
    )
    assert len(recs & holdout_pairs) / len(recs) >= 3 * len(
        untried & holdout_pairs
    ) / len(untried)


def test_recommendations_fall_back_to_other_verticals(spark, tables):
    history = [send(send_ts=ago(20))] + [
        send(send_ts=ago(20), dp_pub="other", offer_id=n, vertical="Solar")
        for n in (2, 3)
    ]
    recs = jobs.list_offer_recommendations(spark, tables(sends=[*history, send()]))
    assert collect_rows(recs, "dp_pub", "offer_id") == [
        ("S_7", 2),
        ("S_7", 3),
        ("other", 1),
    ]


def compute_peer_distances(spark, source: str):
    """Check the job; return assigned-centroid distances, vertical shares and all centroid distances."""
    sends = read_sends(source)
    counts = pd.crosstab(sends.dp_pub, sends.vertical)
    result = (
        jobs.list_peer_groups(spark, source).toPandas().set_index("dp_pub").sort_index()
    )
    assert result.drops.to_dict() == counts.sum(axis=1).to_dict()
    assert result.top_vertical.to_dict() == counts.idxmax(axis=1).to_dict()
    assert result.peer_group.between(0, 5).all()

    shares = counts.div(counts.sum(axis=1), axis=0)
    centroids = shares.groupby(result.peer_group).mean()
    assigned_dists = np.linalg.norm(
        shares.to_numpy() - centroids.loc[result.peer_group].to_numpy(), axis=1
    )
    assert result.distance.to_numpy() == pytest.approx(assigned_dists, abs=1e-6)
    return (
        assigned_dists,
        shares,
        np.linalg.norm(shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2),
    )


def test_peer_groups_are_compact_and_assign_lists_to_nearest_centroid(spark, source):
    assigned_dists, shares, all_dists = compute_peer_distances(spark, source)
    assert (assigned_dists <= all_dists.min(axis=1) + 1e-9).mean() >= 0.95
    assert (assigned_dists**2).sum() <= 0.8 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()


def test_rare_verticals_separate_peer_groups_at_high_cardinality(spark, tables):
    sends = [send(dp_pub="broad", vertical=f"common {n}") for n in range(320)] * 50
    for n in range(200):
        sends += [send(dp_pub=f"list {n}", vertical=f"rare {n % 5}")]
        sends += [send(dp_pub=f"list {n}", vertical=f"common {n}")] * (n < 20)
    assigned_dists, shares, all_dists = compute_peer_distances(
        spark, tables(sends=sends)
    )
    assert (assigned_dists <= all_dists.min(axis=1) + 1e-9).mean() >= 0.95
    assert (assigned_dists**2).sum() <= 0.3 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("others", [0, 200])
def test_fewer_profiles_than_groups(spark, tables, others):
    sends = [
        send(),
        send(vertical="Solar"),
        *(send(dp_pub=f"list {n}") for n in range(others)),
    ]
    assigned_dists, *_ = compute_peer_distances(spark, tables(sends=sends))
    assert assigned_dists.tolist() == [0] * (1 + others)


def test_fewer_lists_than_groups(spark, tables):
    source = tables(sends=[send(), send(dp_pub="other", vertical="Solar")])
    assert collect_rows(
        jobs.list_peer_groups(spark, source), "peer_group", "distance"
    ) == [(0, 0), (1, 0)]


def test_dkim_lift_controls_for_confounding_by_list(spark, tables):
    def make_send(dp_pub, message, delivered, clicks_per_thousand):
        clicks = delivered * clicks_per_thousand // 1000
        return send(dp_pub=dp_pub, message=message, delivered=delivered, clicks=clicks)

    # DKIM has a 20% higher CTR on each list, but most of its volume goes to the low-CTR list.
    sends = [
        make_send("weak", "DKIM", 90_000, 6),
        make_send("weak", None, 10_000, 5),
        make_send("strong", "DKIM", 10_000, 60),
        make_send("strong", None, 90_000, 50),
    ]
    (result,) = jobs.dkim_lift(spark, tables(sends=sends)).collect()
    assert (result.comparisons, result.click_lift) == (2, pytest.approx(1.2))
    assert result.click_lift_low is None


def test_dkim_lift_confidence_interval_has_nominal_coverage(spark, tables):
    rng, sends = np.random.default_rng(0), []
    for vertical, dp_pub in product(range(300), range(60)):
        baseline_clicks = rng.uniform(20, 200)
        for message, lift in [("DKIM", 1.2), (None, 1.0)]:
            clicks = int(rng.poisson(baseline_clicks * lift * rng.gamma(10, 0.1)))
            keys = {"vertical": str(vertical), "dp_pub": str(dp_pub)}
            sends.append(send(message=message, clicks=clicks, **keys))
    result = jobs.dkim_lift(spark, tables(sends=sends)).collect()
    assert (
        0.9
        < np.mean([row.click_lift_low < 1.2 < row.click_lift_high for row in result])
        < 0.98
    )


def test_forecast_backtest_beats_mean_revenue_baseline(spark, sample):
    plans, sends, offers, accounts = load_tables(
        spark, sample, PLANNED_SENDS, SENDS, OFFERS, ACCOUNTS
    )
    train = sends.where(F.col("send_ts") < timestamp_ntz_lit(CUTOFF))
    forecast = forecast_plans(
        filter_upcoming(plans, CUTOFF), train, offers, accounts
    ).toPandas()
    actual = read_sends(sample).astype({"revenue": float}).dropna(subset="revenue")
    join_keys = ["dp_pub", "offer_id", "day"]
    daily_means = (
        actual.assign(day=actual.send_ts.dt.date).groupby(join_keys).revenue.mean()
    )
    matched = forecast.assign(day=forecast.scheduled_ts.dt.date).join(
        daily_means, on=join_keys, how="inner"
    )
    baseline = actual.revenue[actual.send_ts < CUTOFF].mean()
    model_error = (matched.predicted_revenue - matched.revenue).abs().sum()
    error_ratio = model_error / (baseline - matched.revenue).abs().sum()
    assert len(matched) > 500 and error_ratio < 0.7, error_ratio


def test_ecpm_change_points_maximize_split_score(spark, source):
    sends = read_sends(source).query("delivered > 0").astype({"revenue": float})
    daily = sends.groupby(["offer_id", sends.send_ts.dt.date])[
        ["revenue", "delivered"]
    ].sum()
    actual = {
        row.offer_id: row for row in jobs.offer_ecpm_breaks(spark, source).collect()
    }
    histories = {
        key: days for key, days in daily.groupby("offer_id") if len(days) >= 14
    }
    assert actual and actual.keys() == histories.keys()
    for offer_id, days in histories.items():
        splits, amounts, row = {}, days.to_numpy(float), actual[offer_id]
        for idx in range(7, len(days) - 6):
            (revenue_before, n_before), (revenue_after, n_after) = amounts[:idx].sum(
                0
            ), amounts[idx:].sum(0)
            ecpms = revenue_before * 1000 / n_before, revenue_after * 1000 / n_after
            score = (ecpms[0] - ecpms[1]) * math.sqrt(
                n_before * n_after / (n_before + n_after)
            )
            splits[days.index[idx][1]] = (*ecpms, score)
        assert row.send_days == len(days) and row[3:] == pytest.approx(
            splits[row.break_date]
        )
        assert row.score == pytest.approx(max(score for *_, score in splits.values()))


def test_regularized_loss_has_zero_gradient_at_fitted_health_weights(spark, sample):
    sends = read_sends(sample).astype({"revenue": float})
    overrides = pd.read_parquet(f"{sample}/affiliate_overrides.parquet").set_index(
        "dp_pub"
    )
    affiliate = sends.dp_pub.map(overrides.affiliate_id).fillna(sends.affiliate_id)
    month = sends.send_ts.dt.year * 12 + sends.send_ts.dt.month
    grouped = sends[sends.send_ts >= "2022-01-01"].groupby([affiliate, month])
    features, labels = [], []
    for _, monthly in (
        grouped[["revenue", "delivered", "clicks", "opens"]].sum().groupby(level=0)
    ):
        monthly = monthly.droplevel(0)
        means = monthly.rolling(2).mean().iloc[1:]
        means = means.assign(
            ecpm=means.revenue / means.delivered, cto=means.clicks / means.opens
        )
        metrics = means[["revenue", "ecpm", "cto", "delivered"]].ffill()
        changes = (metrics / metrics.shift() - 1).clip(-1, 1).dropna()
        for month_idx, row in changes[changes.index <= month.max() - 2].iterrows():
            features.append([*row, 1])
            labels.append(
                monthly.revenue.get(month_idx + 1, 0) >= monthly.revenue[month_idx]
            )

    rows_by_term = {
        row.term: row for row in jobs.health_score_weights(spark, sample).collect()
    }
    weights = np.array(
        [rows_by_term[term].weight for term in [*metrics.columns, "intercept"]]
    )
    errors = 1 / (1 + np.exp(-np.array(features) @ weights)) - np.array(labels)
    assert {row.examples for row in rows_by_term.values()} == {len(labels)}
    assert np.abs(errors @ features + weights).max() < 1e-3


def test_health_weights_are_zero_without_examples(spark, empty):
    assert (
        collect_rows(jobs.health_score_weights(spark, empty), "weight", "examples")
        == [(0, 0)] * 5
    )
