"""A small hand-made network whose scores are known exactly."""

from __future__ import annotations

from meshrank.schema import TABLE_SCHEMAS
from meshrank.sources.tables import NetworkTables

# A small network made up for the tests: four authors (author 4 has no edges),
# three papers (the title of paper 2 starts with an unclosed quote), two orgs and
# two venues.
GOLDEN_ROWS = {
    "authors": [
        (1, "Ada", "North Institute", 2, 3, 1, 1.5, 1.75, "graphs;ranking"),
        (2, "Bo", "North Institute", 3, 3, 1, 1.5, 1.25, "databases"),
        (3, "Cy", "South Labs", 1, 0, 0, 0.0, 0.0, "streams"),
        (4, "Di", None, 0, 0, 0, 0.0, 0.0, None),
    ],
    "papers": [
        (1, "Ranking networks", "Ada;Bo", "North Institute", 2010, "Graph Conf", "First."),
        (2, '"Open questions', "Bo;Ada", "North Institute", 2012, "Graph Conf", "Second."),
        (3, "Fast joins", "Cy;Bo", "South Labs;North Institute", 2014, "Data Journal", "Third."),
    ],
    "orgs": [(1, "North Institute", "university"), (2, "South Labs", "company")],
    "venues": [(1, "Graph Conf"), (2, "Data Journal")],
    "coauthorships": [(1, 1, 2, 2.0), (2, 2, 3, 1.0)],
    "citations": [(1, 2, 1), (2, 3, 1), (3, 3, 2)],
    "publications": [(1, 1, 1), (2, 2, 1), (3, 3, 2)],
    "affiliations": [(1, 1, 1), (2, 2, 1), (3, 3, 2)],
    "authorships": [(1, 1, 1, 1.0), (2, 2, 1, 2.0), (3, 2, 2, 1.0), (4, 1, 2, 2.0), (5, 3, 3, 1.0), (6, 2, 3, 2.0)],
}

# Expected scores of the small network after rounds 1, 2 and 3 (global-id order:
# authors 1-4, papers 1-3, orgs 1-2, venues 1-2).
GOLDEN_KEYS = [("author", 1), ("author", 2), ("author", 3), ("author", 4), ("paper", 1), ("paper", 2),
               ("paper", 3), ("org", 1), ("org", 2), ("venue", 1), ("venue", 2)]
GOLDEN_SCORES = {
    1: [9 / 29, 12 / 29, 6 / 29, 2 / 29, 3 / 7, 1 / 3, 5 / 21, 2 / 3, 1 / 3, 2 / 3, 1 / 3],
    2: [0.3939018728, 0.4073672806, 0.1857297632, 0.0130010834, 0.4414619038, 0.3706380343,
        0.1879000619, 0.7777777778, 0.2222222222, 0.7619047619, 0.2380952381],
    3: [0.4045070558, 0.4441207334, 0.1490025239, 0.0023696868, 0.4678505891, 0.3790858316,
        0.1530635793, 0.8118237416, 0.1881762584, 0.8120999381, 0.1879000619],
}


def make_tables(spark, rows=None) -> NetworkTables:
    rows = rows or GOLDEN_ROWS
    return NetworkTables(**{t: spark.createDataFrame(rows.get(t, []), TABLE_SCHEMAS[t]) for t in TABLE_SCHEMAS})
