"""Comparing a Spark result with the same query stated in SQL and run by DuckDB."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("authors", "papers", "orgs", "venues", "coauthorships", "citations", "publications", "affiliations",
          "authorships", "supplier", "orders", "nation", "customer", "lineitem", "part")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    out = []
    for x in row:
        if x is None:
            out.append((2, ""))
        elif isinstance(x, bool):
            out.append((0, str(int(x))))
        elif isinstance(x, int):
            out.append((0, f"{x:+025d}"))
        elif isinstance(x, float):
            out.append((1, f"{x:.6e}"))
        else:
            out.append((0, str(x)))
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key: list[str] | None = None, rel: float = 1e-9,
                abs_: float = 1e-12) -> None:
    """Rows equal as a bag; numbers within tolerance. Rows are matched after sorting
    by ``key`` (exact columns) or by all columns."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    cols = list(expected.columns)
    order = [cols.index(c) for c in (key or cols)]

    def rows(df):
        rs = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
        return sorted(rs, key=lambda r: _sort_key([r[i] for i in order]) + _sort_key(r))

    bad = [(g, e) for g, e in zip(rows(got), rows(expected))
           if not all(_close(a, b, rel, abs_) for a, b in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def assert_places(rows: pd.DataFrame, groups: list[str], rel: float = 1e-12) -> None:
    """Each ``place`` is one plus the number of higher scores in its group. Scores that only
    rounding noise sets apart may count as higher or as equal."""
    for _, group in rows.groupby(groups) if groups else [(None, rows)]:
        scores, place = group["score"].to_numpy(), group["place"].to_numpy()
        ordered = np.sort(scores)
        above = lambda limit: len(ordered) - np.searchsorted(ordered, limit, side="right")
        least, most = 1 + above(scores * (1 + rel)), above(scores * (1 - rel)) + (scores == 0)
        assert ((least <= place) & (place <= most)).all(), group[(place < least) | (place > most)].head()
