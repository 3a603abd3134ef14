"""Plain CSV files land in order, value for value, and only once."""

import pytest

from ordermill.schema import FEED_BUSINESS
from ordermill.sources.feed import MissingColumnsError, read_feed
from ordermill.sources.landing import land_csv_files

# Made-up field texts: an order's key, and a dish text with a comma, quotes, a backslash and a line break.
DISH = 'Pie, "hot" \\ cold\nsecond line '


def write_csv(path, columns, records):
    quoted = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    lines = [",".join(columns)] + [",".join(quoted(r.get(c)) for c in columns) for r in records]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8", newline="")
    return str(path)


def test_lands_in_order_and_once(spark, tmp_path):
    a = write_csv(tmp_path / "a.csv", FEED_BUSINESS, [{"order_id": "1", "food_item": DISH}, {"order_id": " NA ", "gender": ""}, {"order_id": "1", "food_item": DISH}])
    b = write_csv(tmp_path / "b.csv", FEED_BUSINESS[::-1], [{"order_id": str(i)} for i in range(3, 30)])  # columns in another order
    feed_path = str(tmp_path / "feed.parquet")
    land_csv_files(spark, [a], feed_path)
    for _ in range(2):
        out = sorted(land_csv_files(spark, [a, b], feed_path).collect(), key=lambda r: r.feed_seq)
        assert [(r.feed_seq, r.batch_id, r.order_id) for r in out] == (
            [(0, 0, "1"), (1, 0, " NA "), (2, 0, "1")] + [(i, 1, str(i)) for i in range(3, 30)])
    assert out[0].food_item == DISH and out[1].gender is None
    assert all(x.received_at <= y.received_at for x, y in zip(out, out[1:]))
    assert read_feed(spark, feed_path).count() == 30


def test_missing_column_fails(spark, tmp_path):
    short = write_csv(tmp_path / "short.csv", FEED_BUSINESS[:-1], [{"order_id": "1"}])
    with pytest.raises(MissingColumnsError):
        land_csv_files(spark, [short], str(tmp_path / "feed.parquet"))


def land_in_splits(spark, path, feed_path, size):
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
    try:
        land_csv_files(spark, [path], feed_path)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    return [(r.feed_seq, r.order_id, r.food_item) for r in sorted(spark.read.parquet(feed_path).collect(), key=lambda r: r.feed_seq)]


def test_splits_inside_fields_keep_records_whole(spark, tmp_path):
    # Made-up dishes: line breaks of both kinds, doubled quotes at line ends, lines that look like records, empty lines.
    dishes = [DISH, "a\r\nb", 'he said ""\n"",x\n', "1,2,3\n4,5,6\n" * 40, "\n\n\n", "plain", None, '"', ",", '"\n"']
    records = [{"order_id": str(i), "food_item": dishes[i % len(dishes)]} for i in range(60)]
    path = write_csv(tmp_path / "split.csv", FEED_BUSINESS, records)
    for size in (97, 1000):
        got = land_in_splits(spark, path, str(tmp_path / f"feed{size}.parquet"), size)
        assert got == [(i, r["order_id"], r["food_item"]) for i, r in enumerate(records)]


def test_stray_quotes_and_empty_lines(spark, tmp_path):
    """A quote in an unquoted field doesn't open one, and records after it stay apart."""
    at = FEED_BUSINESS.index("food_item")
    line = lambda key, dish: ",".join(key if i == 0 else dish if i == at else "" for i in range(len(FEED_BUSINESS)))
    header = ",".join(FEED_BUSINESS)
    assert FEED_BUSINESS[0] == "order_id"
    for name, dish in (("stray", '5" pie'), ("sound", "pie")):
        path = tmp_path / f"{name}.csv"
        path.write_text("\r\n".join([header, line("1", dish), "", line("2", "tea"), line("3", dish), ""]), encoding="utf-8", newline="")
        got = land_in_splits(spark, str(path), str(tmp_path / f"{name}.parquet"), 50)
        assert got == [(0, "1", dish), (1, "2", "tea"), (2, "3", dish)]


def test_number_of_jobs_does_not_grow_with_files(spark, tmp_path):
    def jobs(n_files):
        paths = [write_csv(tmp_path / f"{n_files}-{i}.csv", FEED_BUSINESS, [{"order_id": str(i)}]) for i in range(n_files)]
        spark.sparkContext.setJobGroup(f"land-{n_files}", "")
        land_csv_files(spark, paths, str(tmp_path / f"feed-{n_files}.parquet"))
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"land-{n_files}"))

    assert jobs(12) <= jobs(2)
