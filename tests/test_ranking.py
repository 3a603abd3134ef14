from itertools import groupby

from ordermill.operators.ranking import number_rows


def test_places_follow_the_order_across_tasks(spark):
    # One group holds most rows, so that it spreads over several ranges; every value of v occurs three times.
    given = [("big" if i % 10 else f"g{i % 4}", i // 3) for i in range(3_000)]
    rows = spark.createDataFrame(given, "g string, v long").repartition(7)
    got = sorted((r.g, r.place, r.v, r.group_rows) for r in number_rows(rows, ["g"], ["v"]).collect())
    for g, members in groupby(got, key=lambda r: r[0]):
        members = list(members)
        values = sorted(v for name, v in given if name == g)
        assert [(r[1], r[2]) for r in members] == list(enumerate(values))
        assert {r[3] for r in members} == {len(values)}


def test_one_group_nulls_first_and_no_rows(spark):
    rows = spark.createDataFrame([(3,), (None,), (1,)], "v long")
    assert sorted((r.place, r.v) for r in number_rows(rows, [], ["v"]).collect()) == [(0, None), (1, 1), (2, 3)]
    assert number_rows(rows.limit(0), [], ["v"]).count() == 0
