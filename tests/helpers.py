import datetime
import decimal

import duckdb


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(folder, sql, tables=("order_feed", "city_dim", "cuisine_dim", "route_dim", "load_batches",
                                   "change_requests")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def write_parquet(spark, rows_, ddl, folder, name):
    spark.createDataFrame(rows_, ddl).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def ts(s):
    return datetime.datetime.fromisoformat(s)
