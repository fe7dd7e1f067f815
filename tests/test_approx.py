"""Approximate funnel reports stay within 2% of the exact counts."""

from __future__ import annotations

from hiresight.plans import funnel as jobs


def _within(approx, exact, tol=0.02):
    a = {r[:-1]: r[-1] for r in approx}
    e = {r[:-1]: r[-1] for r in exact}
    assert a.keys() == e.keys()
    for k, v in e.items():
        assert a[k] > 0 and abs(a[k] - v) <= tol * v, (k, a[k], v)


def test_approx_funnel(spark, sf_dir):
    approx = [(r.stage_name, r.candidates_at_stage) for r in jobs.approx_funnel_conversion(spark, sf_dir).collect()]
    exact = [(r.stage_name, r.candidates_at_stage) for r in jobs.funnel_conversion(spark, sf_dir).collect()]
    _within(approx, exact)


def test_approx_heatmap(spark, odd_dir):
    cols = ["department", "stage_name", "candidate_count"]
    approx = [tuple(r) for r in jobs.approx_department_stage_heatmap(spark, odd_dir).select(*cols).collect()]
    exact = [tuple(r) for r in jobs.department_stage_heatmap(spark, odd_dir).select(*cols).collect()]
    _within(approx, exact)
