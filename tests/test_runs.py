"""Runs kept under a name: opened, reported on and compared without ranking again."""

import pytest

from golden import GOLDEN_KEYS, GOLDEN_ROWS, GOLDEN_SCORES, make_tables
from meshrank.plans import approx, reports, runs
from meshrank.sources import fs


def test_a_kept_run_opens_with_its_scores(spark, golden, scratch):
    runs.keep_run(spark, golden, "first", scratch)
    net, result = runs.open_run(spark, "first", scratch)
    scores = {(net.description.types[r.vt - 1], r.local_id): r.score for r in result.scores(spark).collect()}
    assert scores == {k: pytest.approx(v, abs=1e-9) for k, v in zip(GOLDEN_KEYS, GOLDEN_SCORES[3])}
    assert net.vertices.count() == len(GOLDEN_KEYS) and net.edges.count() > 0
    with pytest.raises(FileExistsError):
        runs.keep_run(spark, golden, "first", scratch)
    with pytest.raises(FileNotFoundError):
        runs.open_run(spark, "second", scratch)
    fs.claim(spark, f"{scratch}/stopped/claim")  # a run that began and never ended
    with pytest.raises(FileNotFoundError):
        runs.open_run(spark, "stopped", scratch)


def test_comparisons_mirror_each_other(spark, golden, scratch):
    more = dict(GOLDEN_ROWS, citations=[*GOLDEN_ROWS["citations"], (4, 1, 3), (5, 2, 9)])
    runs.keep_run(spark, golden, "old", scratch)
    runs.keep_run(spark, make_tables(spark, more), "new", scratch)
    same = runs.compare_runs(spark, "old", "old", scratch).collect()
    assert len(same) == len(GOLDEN_KEYS) and all(r.rise == 0 and r.old_score == r.new_score for r in same)
    there, back = ({(r.vtype, r.local_id): r for r in runs.compare_runs(spark, a, b, scratch).collect()}
                   for a, b in (("old", "new"), ("new", "old")))
    assert there.keys() == back.keys() and ("paper", 9) in there and there["paper", 9].old_place is None
    for key, r in there.items():
        assert (r.old_score, r.new_place) == (back[key].new_score, back[key].old_place)
        assert back[key].rise == (None if r.rise is None else -r.rise)


def test_reports_read_a_kept_run(spark, sf001, scratch, monkeypatch):
    from meshrank.sources.tables import load_tables

    run = runs.keep_run(spark, load_tables(spark, sf001), "one", scratch)
    jobs = [reports.top_vertices_per_type, reports.scores_with_payload, reports.org_author_influence, reports.venue_year_influence,
            reports.author_influence_report, reports.score_history, reports.round_score_changes, reports.type_score_summary,
            approx.approx_score_quantiles]

    def never(*_, **__):
        raise AssertionError("ranked again")

    monkeypatch.setattr(reports, "flagship_run", never)
    monkeypatch.setattr(approx, "flagship_run", never)
    for job in jobs:
        assert job(spark, sf001, run=runs.open_run(spark, "one", scratch)).count() > 0
    assert run[1].last_round == 3
