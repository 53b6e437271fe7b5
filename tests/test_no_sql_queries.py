"""Queries whose results no SQL states exactly, checked against brute force."""

import bisect

from pyspark.sql import functions as F

from meshrank.plans import approx
from meshrank.plans.network import load_network
from meshrank.plans.ranking import read_snapshot, round_path, run_until_converged
from meshrank.plans.rank_jobs import rank_iterate
from meshrank.sources import tsv
from meshrank.sources.tables import load_tables


def _change(spark, run_dir, r):
    a = {(x.vt, x.local_id): x.score for x in read_snapshot(spark, round_path(run_dir, r)).collect()}
    b = {(x.vt, x.local_id): x.score for x in read_snapshot(spark, round_path(run_dir, r - 1)).collect()}
    return sum(abs(a[k] - b[k]) for k in a)


def test_convergence_stops_at_the_first_small_change(spark, sf001, scratch):
    net = load_network(spark, load_tables(spark, sf001), f"{scratch}/net")
    tol, cap = 1e-3, 12
    res = run_until_converged(net, f"{scratch}/run", tol, cap)
    changes = [_change(spark, res.run_dir, r) for r in range(2, res.last_round + 1)]
    assert all(c >= tol for c in changes[:-1])
    assert changes[-1] < tol or res.last_round == cap


def _within_rank(sorted_values, value, q, slack):
    n = len(sorted_values)
    lo, hi = bisect.bisect_left(sorted_values, value), bisect.bisect_right(sorted_values, value)
    return lo <= q * n + slack and hi >= q * n - slack


def test_score_quantiles_are_within_one_percent_of_rank(spark, sf001):
    exact = rank_iterate(spark, sf001).collect()
    got = approx.approx_score_quantiles(spark, sf001).collect()
    for row in got:
        values = sorted(r.score for r in exact if r.vtype == row.vtype)
        assert row.score in values
        assert _within_rank(values, row.score, row.q, 0.01 * len(values) + 1)


def test_degree_quantiles_and_exact_maximum(spark, sf001):
    from meshrank.plans.structure import vertex_degrees

    degrees = vertex_degrees(spark, sf001).collect()
    for row in approx.approx_degree_quantiles(spark, sf001).collect():
        values = sorted(r.in_edges for r in degrees if r.vtype == row.vtype)
        if row.q == 1.0:
            assert row.in_degree == values[-1]
        else:
            assert _within_rank(values, row.in_degree, row.q, 0.01 * len(values) + 1)


def test_scan_vertices_returns_every_exported_line(spark, sf001, scratch):
    tables = load_tables(spark, sf001)
    out = f"{scratch}/export"
    tsv.export_text_layout(spark, tables, out)
    rows = tsv.scan_vertices(spark, out + "/")
    counts = {r.vtype: r["count"] for r in rows.groupBy("vtype").count().collect()}
    assert counts == {"author": tables.authors.count(), "paper": tables.papers.count(),
                      "org": tables.orgs.count(), "venue": tables.venues.count()}
    assert rows.where(F.split("payload", "\t")[0].cast("long") != F.col("local_id")).count() == 0
