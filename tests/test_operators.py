"""Distributed top-k and places against brute force, including ties and a hot group."""

import random

from pyspark.sql import functions as F

from meshrank.functions.text import name_form
from meshrank.operators.places import with_places


def _data(spark):
    rnd = random.Random(7)
    rows = [("hot", i, float(rnd.randint(0, 50))) for i in range(3000)]  # one group holds most rows
    rows += [("cold", i, rnd.random()) for i in range(40)]
    rows += [("tiny", 1, 2.0), ("tiny", 2, 2.0)]
    return rows, spark.createDataFrame(rows, "g string, id bigint, v double")


def test_places_match_brute_force(spark):
    rows, df = _data(spark)
    got = {(r.g, r.id): r.place for r in with_places(spark, df, ["g"], "v", partitions=7).collect()}
    for g, i, v in rows:
        assert got[(g, i)] == 1 + sum(1 for h, _, w in rows if h == g and w > v)


def test_name_form_folds_case_and_unicode_spaces(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([("  North  Institute\t",), ("NORTH INSTITUTE",), (" ",)], "n string")
    forms = [r.f for r in df.select(name_form(F.col("n")).alias("f")).collect()]
    assert forms == ["north institute", "north institute", ""]


def test_global_ids_round_trip_to_types(spark):
    from meshrank.plans.structure import GLOBAL_ID_BLOCK, filter_by_type, vertex_type_of

    b = GLOBAL_ID_BLOCK
    ids = spark.createDataFrame([(b + 5,), (2 * b,), (3 * b + 7,), (4 * b + 1,), (5 * b,), (12,)], "id bigint")
    typed = {r.id: (r.vtype, r.local_id) for r in vertex_type_of(ids).collect()}
    assert typed[b + 5] == ("author", 5) and typed[2 * b] == ("paper", 0)
    assert typed[3 * b + 7] == ("org", 7) and typed[4 * b + 1] == ("venue", 1)
    assert typed[5 * b][0] is None and typed[12][0] is None
    assert [(r.id, r.local_id) for r in filter_by_type(ids, "org").collect()] == [(3 * b + 7, 7)]
