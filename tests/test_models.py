"""Tests for the ML models on held-out data, synthetic patterns and degenerate input."""

import itertools
import random
from collections import Counter
from datetime import date, datetime, timedelta
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from musterbook.definitions import load_sql_definition
from musterbook.models import fitting
from musterbook.models import queries as models
from musterbook.models.anomalies import unusual_directory_changes
from musterbook.models.leaver_risk import leaver_risk_model
from musterbook.models.resolution_time import resolution_time_model
from musterbook.models.segments import USAGE_COLUMNS, usage_segments
from musterbook.models.teams import informal_teams
from musterbook.operators import communities
from musterbook.settings import HEAVY_KEY_ROWS_CONF
from musterbook.workspace import materialize
from tests.support.compare import assert_matches_sql, run_sql
from tests.support.plans import find_plan_operators
from tests.support.rows import (
    AS_OF,
    make_account,
    collect_by_key,
    entry,
    make_df,
    collect_tuples,
)

ML_MODELS = (
    models.leaver_risk_model,
    models.resolution_time_model,
    models.usage_segments,
    models.informal_teams,
    models.unusual_directory_changes,
)
# Model -> (prediction column, SQL definition of the remaining columns).
DETERMINISTIC_CHECKS = {
    models.leaver_risk_model: ("risk", "last_years_staff"),
    models.resolution_time_model: ("predicted_hours", "new_issue_hours"),
    models.usage_segments: ("segment", "usage_counts"),
}


def test_leaver_risk_meets_minimum_auc_on_holdout_year(spark, large_dir):
    scored_pdf = models.leaver_risk_model(spark, large_dir).toPandas()
    assert scored_pdf.risk.between(0, 1).all()
    num_leavers = scored_pdf.has_left.sum()
    num_stayers = (~scored_pdf.has_left).sum()
    rank_sum = scored_pdf.risk.rank()[scored_pdf.has_left].sum()
    assert (rank_sum - num_leavers * (num_leavers + 1) / 2) / (
        num_leavers * num_stayers
    ) >= 0.6


def test_leaver_risk_has_no_leakage_from_holdout_year(spark):
    # Using an Observation makes fitted models unserializable, so they cannot be sent to executors.
    # Scoring must still work.
    spark.range(1).observe(Observation(), count("*")).collect()

    def score_accounts(holdout_leavers):
        deletion_dates = dict.fromkeys(range(0, 40, 2), date(2023, 3, 30))
        deletion_dates |= dict.fromkeys(holdout_leavers, date(2023, 3, 31))
        accounts = [
            make_account(
                f"u{i}",
                title=["Temp", None][i % 2],
                created=date(2020, 1, 1),
                is_deleted=i in deletion_dates,
                deleted=deletion_dates.get(i),
            )
            for i in range(100)
        ]
        accounts.append(make_account("new", title="Unseen", created=date(2023, 3, 30)))
        return collect_by_key(
            leaver_risk_model(make_df(spark, "account_mirror", accounts), AS_OF)
        )

    baseline = score_accounts([])
    high_attrition = score_accounts(range(41, 100, 2))
    assert len(baseline) == 81
    assert {name: row.risk for name, row in baseline.items()} == pytest.approx(
        {name: row.risk for name, row in high_attrition.items()}, abs=1e-5
    )
    assert baseline["u40"].risk == baseline["u42"].risk > baseline["u41"].risk
    assert (baseline["u41"].has_left, high_attrition["u41"].has_left) == (False, True)


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_resolution_time_beats_median_baseline_on_holdout_issues(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    _, [(median,)] = run_sql(data_dir, load_sql_definition("median_training_hours"))
    scored_pdf = models.resolution_time_model(spark, data_dir).toPandas()
    assert (scored_pdf.predicted_hours >= 0).all()
    log_actual = np.log1p(scored_pdf.actual_hours)
    log_mae = (np.log1p(scored_pdf.predicted_hours) - log_actual).abs().mean()
    assert log_mae <= 0.85 * (np.log1p(median) - log_actual).abs().mean()


def test_resolution_time_trains_only_on_issues_resolved_before_cutoff(spark):
    def make_issue(issue_id, created, hours):
        return {
            "id": issue_id,
            "created": created,
            "resolutiondate": created + timedelta(hours=hours),
        }

    def predict(*issues):
        return collect_tuples(
            resolution_time_model(
                make_df(spark, "tracker_issues", issues), date(2023, 7, 1)
            )
        )

    open_at_cutoff = make_issue(1, datetime(2023, 6, 30), 24)
    holdout_issue = make_issue(2, datetime(2023, 7, 1), 1.5)
    assert predict(open_at_cutoff, holdout_issue) == [(2, None, 1.5)]
    assert predict(
        open_at_cutoff, holdout_issue, make_issue(3, datetime(2023, 1, 1), 7)
    ) == [(2, 7.0, 1.5)]


def test_usage_segments_assign_logins_to_nearest_centroid(spark, sample_dir):
    segments_df = models.usage_segments(spark, sample_dir)
    assert_matches_sql(
        segments_df.drop("segment"), sample_dir, load_sql_definition("usage_counts")
    )
    logins_pdf = segments_df.toPandas()
    features = np.log1p(logins_pdf[list(USAGE_COLUMNS)])
    centroids = features.groupby(logins_pdf.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.sum(axis=1).is_monotonic_increasing
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (distances.argmin(axis=1) == logins_pdf.segment).mean() >= 0.95


def test_usage_segments_handle_fewer_points_than_clusters(spark):
    issues_df = make_df(
        spark,
        "tracker_issues",
        [{"id": 1, "reporter": "a"}, {"id": 2, "reporter": "b"}],
    )
    segments_df = usage_segments(make_df(spark, "tracker_records", []), issues_df)
    assert dict(collect_tuples(segments_df, "login", "segment")) == {"a": 0, "b": 0}


def test_detects_synthetic_teams_despite_noise_and_bot_account(spark):
    rng = random.Random(5)
    expected_teams = [
        [f"t{team}-{member}" for member in range(size)]
        for team, size in enumerate([5, 8, 12] * 3)
    ]
    usernames = [name for team in expected_teams for name in team]
    pairs = [
        rng.sample(team, 2) for team in expected_teams for _ in range(8 * len(team))
    ]
    pairs += [rng.sample(usernames, 2) for _ in range(60)] + [
        ("robot", name) for name in usernames
    ] * 4
    issues = [
        {"id": i, "reporter": src, "assignee": dst}
        for i, (src, dst) in enumerate(pairs)
    ]
    accounts = [
        make_account(name, department="Guest" if name.endswith("-0") else name[:2])
        for name in usernames
    ]
    assignments = collect_by_key(
        informal_teams(
            make_df(spark, "tracker_issues", issues),
            make_df(spark, "account_mirror", [*accounts, make_account("robot")]),
        )
    )
    pair_confusion = Counter(
        (left[:2] == right[:2], assignments[left].team == assignments[right].team)
        for left, right in itertools.combinations(usernames, 2)
    )
    assert pair_confusion[True, True] >= 0.95 * (
        pair_confusion.total() - pair_confusion[False, False]
    )
    assert {name for name in usernames if assignments[name].outside_department} == {
        team[0] for team in expected_teams
    }
    assert assignments["robot"].team_size == 1
    assert all(row.team_handoffs <= row.handoffs for row in assignments.values())


def test_community_detection_runs_until_no_merge_improves_modularity(spark):
    ring_edges = [
        (node, (node + offset) % 120, 1) for node in range(120) for offset in (-1, 1)
    ]
    edges_df = materialize(
        spark.createDataFrame(ring_edges, "node long, peer long, weight long")
    )
    with patch.object(communities, "_sweep", wraps=communities._sweep) as sweep_spy:
        labels = dict(collect_tuples(communities.communities(edges_df)))
    assert sweep_spy.call_count > 9
    volumes = Counter(labels[node] for node, _, _ in ring_edges)
    community_edge_weights = Counter(
        (labels[node], labels[peer]) for node, peer, _ in ring_edges
    )
    assert all(
        weight <= communities.RESOLUTION * volumes[src] * volumes[dst] / len(ring_edges)
        for (src, dst), weight in community_edge_weights.items()
        if src != dst
    )


def make_edges_df(spark, pairs):
    symmetric_edges = [(*edge, 1) for pair in pairs for edge in (pair, pair[::-1])]
    return materialize(
        spark.createDataFrame(symmetric_edges, "node string, peer string, weight long")
    )


def test_community_detection_sweeps_do_not_shuffle_edges(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pairs = [
        pair for team in ("abcd", "efgh") for pair in itertools.combinations(team, 2)
    ]
    original_sweep, shuffles = communities._sweep, []

    def sweep_and_record_shuffles(*args):
        result_df = original_sweep(*args)
        shuffles.extend(find_plan_operators(result_df, "Exchange"))
        return result_df

    with patch.object(communities, "_sweep", sweep_and_record_shuffles):
        labels = dict(
            collect_tuples(communities.communities(make_edges_df(spark, pairs)))
        )
    assert all(labels[src] == labels[dst] for src, dst in pairs)
    assert labels["a"] != labels["e"]
    assert shuffles
    assert not [
        shuffle for shuffle in shuffles if " weight#" in shuffle or " pull#" in shuffle
    ]


def test_communities_are_unchanged_by_block_size_and_hub_splitting(spark, configure):
    rng = random.Random(7)
    usernames = [f"p{i}" for i in range(24)]
    pairs = [rng.sample(usernames, 2) for _ in range(30)] + [
        ("robot", name) for name in usernames[:12]
    ]
    edges_df = make_edges_df(spark, pairs)
    single_block_labels = dict(collect_tuples(communities.communities(edges_df)))
    configure({HEAVY_KEY_ROWS_CONF: "4"})
    with patch.object(communities, "_MAX_BLOCK_TIES", 20):
        assert (
            dict(collect_tuples(communities.communities(edges_df)))
            == single_block_labels
        )
    assert 1 < len(set(single_block_labels.values())) < len(single_block_labels) / 2


@pytest.mark.parametrize(
    "model",
    [models.leaver_risk_model, models.resolution_time_model, models.usage_segments],
)
def test_fit_raises_convergence_error_at_max_iterations(spark, sample_dir, model):
    with patch.object(fitting, "MAX_ITERATIONS", 1), pytest.raises(
        fitting.ConvergenceError
    ):
        model(spark, sample_dir)


def test_flags_injected_anomalies_but_not_routine_changes(spark):
    rng = random.Random(6)
    seq_counter = itertools.count()

    def make_change(name, day, hour, **attrs):
        defaults = {"title": rng.choice(["Dev", "Lead"]), "mail": f"{name}@example.com"}
        return entry(
            next(seq_counter),
            name,
            f"202402{day:02d}{hour:02d}3000.0Z",
            **defaults | attrs,
        )

    routine_changes = [
        make_change(
            f"u{rng.randrange(200)}", day, rng.choice([2, *list(range(8, 18)) * 4])
        )
        for day in range(1, 29)
        for _ in range(50)
    ]
    anomalies = {
        "burst": [make_change(f"u{i}", 13, 3) for i in range(120)],
        "rare_edit": [make_change("u1", 29, 10, mail="other@example.com")],
        "enabled_after_leaving": [make_change("gone", 20, 11)],
    }
    feed_df = make_df(
        spark,
        "directory_feed",
        [*routine_changes, *itertools.chain(*anomalies.values())],
    )
    mirror_df = make_df(
        spark,
        "account_mirror",
        [make_account("gone", is_deleted=True, deleted=date(2024, 1, 5))],
    )
    reasons_by_seq = dict(
        collect_tuples(unusual_directory_changes(feed_df, mirror_df), "seq", "reasons")
    )
    assert reasons_by_seq == {
        row["seq"]: [reason] for reason, rows in anomalies.items() for row in rows
    }
