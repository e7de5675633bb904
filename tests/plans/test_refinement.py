"""Test the iterative refinement against a brute-force reference that updates every point."""

import json

import numpy as np
import pytest

from tests.support import create_df, collect_sorted_rows
from tidemark.operators.histogram import MAX_CELLS, Histogram
from tidemark.operators.nearest import assign_nearest_anchor
from tidemark.operators.refine import PullWeights, fit_anchors, shrink_step
from tidemark.plans.refinement.jobs import Refinement
from tidemark.plans.refinement.reports import approx_refine_trace

RNG = np.random.default_rng(0)
ANCHORS = [620.0, 15.5, 980.0, 300.0, 310.0, 620.0, 455.25]
POINT_DISTRIBUTIONS = {
    "dense": RNG.uniform(0, 1000, 40_000),
    "clumps and outliers": [*RNG.normal(305, 0.01, 900), *[800.0] * 600, -4e6, 4.1e6],
    "on anchors and midway": [15.5, 305.0, 305.0, 800.0, 157.75, 620.0],
    "single": [42.0],
}


def tables(spark, xs, anchors=ANCHORS):
    return (
        create_df(spark, list(enumerate(xs)), "point_id long, x double"),
        create_df(spark, list(enumerate(anchors))[::-1], "anchor_id long, ax double"),
    )


def find_nearest_anchors(xs, anchors):
    return np.abs(np.subtract.outer(xs, anchors)).argmin(axis=1)


def brute_force_refine(xs, rounds, weights=PullWeights(), anchors=ANCHORS):
    xs, means = np.array(xs), []
    for _ in range(rounds):
        targets = np.take(anchors, find_nearest_anchors(xs, anchors))
        xs = (
            xs + weights.to_anchor * (targets - xs) + weights.to_mean * (xs.mean() - xs)
        )
        means.append(xs.mean())
    return xs, means


def assert_matches_brute_force(job, xs, rounds, anchors=ANCHORS):
    expected_xs, expected_means = brute_force_refine(xs, rounds, job.pull, anchors)
    _, final_xs, anchor_ids = zip(*collect_sorted_rows(job.write_points(rounds)))
    np.testing.assert_allclose(final_xs, expected_xs, rtol=1e-10)
    np.testing.assert_array_equal(
        anchor_ids, find_nearest_anchors(expected_xs, anchors)
    )
    np.testing.assert_allclose(job.means(rounds), expected_means, rtol=1e-10)


@pytest.fixture
def passes(monkeypatch):
    """Record the histogram's cell count after each `Histogram.sharpen` pass."""
    cell_counts, sharpen = [], Histogram.sharpen
    monkeypatch.setattr(
        Histogram,
        "sharpen",
        lambda self: (sharpen(self), cell_counts.append(len(self))),
    )
    return cell_counts


def test_single_round_matches_hand_computed_values(spark, tmp_path):
    points_df, anchors_df = tables(spark, [100.0, 200.0, 900.0], [0.0, 400.0, 1000.0])
    assert collect_sorted_rows(
        assign_nearest_anchor(points_df, anchors_df), "anchor_id"
    ) == [(0,), (0,), (2,)]
    new_xs = [
        x for (x,) in collect_sorted_rows(shrink_step(points_df, anchors_df), "new_x")
    ]
    assert new_xs == pytest.approx([102.6, 200.4, 895.0])
    job = Refinement(points_df, anchors_df, tmp_path)
    job.write_trace(rounds=1)
    assert job.trace_file.read_text() == "0\t399.333333\n"


@pytest.mark.parametrize("cloud", POINT_DISTRIBUTIONS)
def test_500_rounds_match_brute_force_within_pass_budget(
    spark, tmp_path, passes, cloud
):
    assert_matches_brute_force(
        Refinement(*tables(spark, POINT_DISTRIBUTIONS[cloud]), tmp_path),
        POINT_DISTRIBUTIONS[cloud],
        500,
    )
    assert len(passes) <= 8


@pytest.mark.parametrize(
    "pull, rounds",
    [
        (PullWeights(0.3, 0.4), 1000),
        (PullWeights(0.05, 0), 50),
        (PullWeights(0.9, 0.6), 3),
        (PullWeights(), 0),
    ],
    ids=["collapses", "no mean", "reorders", "no rounds"],
)
def test_custom_weights_match_brute_force(spark, tmp_path, pull, rounds):
    xs = POINT_DISTRIBUTIONS["dense"][:500]
    assert_matches_brute_force(
        Refinement(*tables(spark, xs), tmp_path, pull), xs, rounds
    )


def test_single_anchor_matches_brute_force(spark, tmp_path):
    xs = POINT_DISTRIBUTIONS["dense"][:50]
    assert_matches_brute_force(
        Refinement(*tables(spark, xs, [7.0]), tmp_path), xs, 20, [7.0]
    )


def test_empty_anchors_yield_null_matches_and_fail_refinement(spark, tmp_path):
    points_df, anchors_df = tables(spark, [1.0], [])
    assert collect_sorted_rows(assign_nearest_anchor(points_df, anchors_df)) == [
        (0, 1.0, None, None)
    ]
    assert fit_anchors(points_df, anchors_df).isEmpty()
    with pytest.raises(ValueError, match="no anchor"):
        Refinement(points_df, anchors_df, tmp_path).means()


def test_empty_points_leave_anchors_unchanged(spark):
    assert collect_sorted_rows(fit_anchors(*tables(spark, [], [5.0]))) == [(0, 5.0, 0)]


@pytest.mark.parametrize(
    "count, max_listed", [(10, None), (13, None), (1000, None), (400, 5)]
)
def test_tie_breaking_is_consistent_across_anchor_counts(spark, count, max_listed):
    anchors = np.random.default_rng(1).integers(0, 1000, count).astype(float)
    xs = [*np.arange(-20, 1020, 0.5), -1e20, 1e20]
    matched_df = assign_nearest_anchor(*tables(spark, xs, anchors), max_listed)
    expected = find_nearest_anchors(np.clip(xs, -20, 1020), anchors)
    assert collect_sorted_rows(matched_df, "point_id", "anchor_id") == list(
        enumerate(expected)
    )


@pytest.mark.parametrize("count", [10, 13, 101, 1000])
def test_500_rounds_with_many_anchors_stay_within_pass_budget(
    spark, tmp_path, passes, count
):
    xs = POINT_DISTRIBUTIONS["dense"][:2000]
    anchors = np.random.default_rng(count).uniform(0, 1000, count)
    assert_matches_brute_force(
        Refinement(*tables(spark, xs, anchors), tmp_path), xs, 500, anchors
    )
    assert len(passes) <= 16 and max(passes) <= 2 * MAX_CELLS


def test_merges_cells_not_needed_by_any_threshold(spark, tmp_path, passes, monkeypatch):
    monkeypatch.setattr("tidemark.operators.histogram.MAX_THRESHOLDS", 140)
    monkeypatch.setattr("tidemark.operators.histogram.MAX_CELLS", 8 * 140)
    assert_matches_brute_force(
        Refinement(*tables(spark, POINT_DISTRIBUTIONS["dense"]), tmp_path),
        POINT_DISTRIBUTIONS["dense"],
        30,
    )
    assert 8 * 140 < max(passes) <= 16 * 140


@pytest.mark.parametrize("max_listed, stop, end", [(100, 120, 500), (3, 1, 2)])
def test_resumes_from_checkpointed_round(spark, tmp_path, max_listed, stop, end):
    xs = POINT_DISTRIBUTIONS["dense"][:2000]
    first_run_means = Refinement(
        *tables(spark, xs), tmp_path, max_listed=max_listed
    ).means(stop)
    resumed_job = Refinement(*tables(spark, xs), tmp_path, max_listed=max_listed)
    assert_matches_brute_force(resumed_job, xs, end)
    assert resumed_job.means(end)[:stop] == first_run_means


def test_completed_rounds_survive_crash_between_passes(spark, tmp_path, monkeypatch):
    xs = POINT_DISTRIBUTIONS["dense"]
    sharpen = Histogram.sharpen

    def crash_after_checkpoint(histogram):
        if json.loads((tmp_path / "means.json").read_text()):
            raise InterruptedError
        sharpen(histogram)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Histogram, "sharpen", crash_after_checkpoint)
        Refinement(*tables(spark, xs), tmp_path).means()
    assert_matches_brute_force(Refinement(*tables(spark, xs), tmp_path), xs, 500)


def test_rejects_checkpoint_from_different_input(spark, tmp_path):
    Refinement(*tables(spark, [1.0, 2.0, 9.0]), tmp_path).means(3)
    for changed_inputs in (
        tables(spark, [1.0, 3.0, 9.0]),
        tables(spark, [1.0, 2.0, 9.0], [5.0]),
    ):
        with pytest.raises(ValueError, match="cannot go on"):
            Refinement(*changed_inputs, tmp_path)


@pytest.mark.parametrize(
    "cloud, rounds, max_listed",
    [*((name, 20, 100) for name in POINT_DISTRIBUTIONS), ("dense", 2, 3)],
)
def test_fit_anchors_matches_reference_kmeans(spark, cloud, rounds, max_listed):
    xs = np.array(POINT_DISTRIBUTIONS[cloud])
    anchors = np.array(ANCHORS)
    for _ in range(rounds):
        assignments = find_nearest_anchors(xs, anchors)
        for anchor_id in set(assignments):
            anchors[anchor_id] = xs[assignments == anchor_id].mean()
    _, positions, counts = zip(
        *collect_sorted_rows(fit_anchors(*tables(spark, xs), rounds, max_listed))
    )
    np.testing.assert_allclose(positions, anchors, rtol=1e-10)
    np.testing.assert_array_equal(
        counts, np.bincount(assignments, minlength=len(anchors))
    )


@pytest.mark.parametrize("cloud", POINT_DISTRIBUTIONS)
def test_approx_trace_error_is_within_one_thousandth_of_range(spark, cloud):
    xs = POINT_DISTRIBUTIONS[cloud]
    estimates = collect_sorted_rows(approx_refine_trace(*tables(spark, xs)))
    exact = [
        (permille, round_no, mean)
        for permille in (5, 10, 20)
        for round_no, mean in enumerate(
            brute_force_refine(xs, 500, PullWeights(permille / 1000))[1]
        )
    ]
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    np.testing.assert_allclose(
        estimates, exact, rtol=0, atol=np.ptp([*xs, *ANCHORS]) / 1000
    )
