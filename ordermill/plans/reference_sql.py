"""Reference SQL (DuckDB dialect) stating what the cleaning, load and report jobs return.

Each constant is a complete query over the landed tables registered as views
under their own names (order_feed, city_dim, cuisine_dim, route_dim).  They
restate the rules independently of the Spark code, in plain row-at-a-time SQL
with windows, so tests can compare the two.  Averages are exact: the mean is
an integer fraction in units of the last output place, rounded half away from
zero with integer division.
"""

from __future__ import annotations

from ordermill.functions.text import NULL_WORDS
from ordermill.schema import (CLEAN_SCHEMA, FEED_BUSINESS, FLAG_COLUMNS, LABEL_COLUMNS, NUMBER_RULES,
                              TEXT_COLUMNS, TIME_COLUMNS, ddl_columns, text_limit)

_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NUM = r"[+-]?[0-9]+(\.[0-9]+)?"
_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?"
_NULL_WORDS = ", ".join(f"'{w}'" for w in [""] + NULL_WORDS)

_DUCK_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "string": "VARCHAR", "boolean": "BOOLEAN",
               "timestamp_ntz": "TIMESTAMP"}


def _duck_type(spark_type: str) -> str:
    return _DUCK_TYPES.get(spark_type, spark_type.upper())


def fold(expr: str) -> str:
    return f"lower(strip_accents({expr}))"


def _trimmed(c: str) -> str:
    t = f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"
    return f"CASE WHEN {t} IN ({_NULL_WORDS}) THEN NULL ELSE {t} END"


def _out_of_range() -> dict[str, str]:
    """Per number column: the parsed, clamped value does not fit the column's type (over p2's columns)."""
    fits = {}
    for c, r in NUMBER_RULES.items():
        if r.is_integer:
            fits[c] = f"(v_{c} BETWEEN -2147483648 AND 2147483647)"
        else:
            fits[c] = f"(abs(v_{c}) < {10 ** (r.precision - r.scale)})"
    return {c: f"(ok_{c} AND (v_{c} IS NULL OR NOT {fits[c]}))" for c in NUMBER_RULES}


def _parse_ctes() -> str:
    """f: trimmed text; p1: number syntax and rounding; p2: clamped values; staged: typed rows with flags."""
    f_cols = ",\n    ".join(f"{_trimmed(c)} AS {c}" for c in FEED_BUSINESS)
    p1 = []
    for c, r in NUMBER_RULES.items():
        p1.append(f"coalesce(regexp_full_match({c}, '{_NUM}'), false) AS ok_{c}")
        if r.is_integer:
            p1.append(f"TRY_CAST(regexp_extract({c}, '^[+-]?[0-9]+') AS DECIMAL(38,0)) AS rd_{c}")
        else:
            p1.append(f"TRY_CAST({c} AS DECIMAL(38,{r.scale})) AS rd_{c}")
        p1.append(f"coalesce(starts_with({c}, '-'), false) AS neg_{c}")
    for c in TIME_COLUMNS:
        p1.append(f"CASE WHEN regexp_full_match({c}, '{_TIME}') THEN TRY_CAST({c} AS TIMESTAMP) END AS t_{c}")
    p2 = []
    for c, r in NUMBER_RULES.items():
        lo = "NULL" if r.low is None else str(r.low)
        hi = "NULL" if r.high is None else str(r.high)
        huge = f"CASE WHEN neg_{c} THEN {lo} ELSE {hi} END"
        clamp = f"rd_{c}"
        if r.low is not None:
            clamp = f"CASE WHEN {clamp} < {r.low} THEN {r.low} ELSE {clamp} END"
        if r.high is not None:
            clamp = f"CASE WHEN {clamp} > {r.high} THEN {r.high} ELSE {clamp} END"
        p2.append(f"CASE WHEN NOT ok_{c} THEN NULL WHEN rd_{c} IS NULL THEN {huge} ELSE {clamp} END AS v_{c}")
    oor = _out_of_range()
    breaches = []
    for c in FEED_BUSINESS:
        if c in TEXT_COLUMNS:
            breaches.append(f"WHEN length({c}) > {text_limit(c)} THEN '{c}|too_long'")
        elif c in NUMBER_RULES:
            breaches.append(f"WHEN {oor[c]} THEN '{c}|out_of_range'")
    typed = []
    for name, t in ddl_columns(CLEAN_SCHEMA):
        if name in NUMBER_RULES:
            expr = f"CASE WHEN NOT {oor[name]} THEN v_{name} END"
        elif name in TIME_COLUMNS:
            expr = f"t_{name}"
        elif name in FLAG_COLUMNS:
            expr = f"coalesce(lower({name}) IN ('yes', 'true', '1', 'y', 't'), false)"
        else:
            expr = name
        typed.append(f"CAST({expr} AS {_duck_type(t)}) AS {name}")
    return f"""f AS (
  SELECT feed_seq, batch_id, CAST(received_at AS TIMESTAMP) AS received_at,
    {f_cols}
  FROM order_feed
),
p1 AS (SELECT *, {", ".join(p1)} FROM f),
p2 AS (SELECT *, {", ".join(p2)} FROM p1),
staged AS (
  SELECT {", ".join(typed)},
    (order_id IS NOT NULL AND customer_id IS NOT NULL AND ok_restaurant_id AND t_order_time IS NOT NULL) AS has_keys,
    CASE {" ".join(breaches)} END AS breach
  FROM p2
)"""


def _clean_ctes() -> str:
    names = [n for n, _ in ddl_columns(CLEAN_SCHEMA)]
    earliest = "\n  UNION ALL ".join(
        f"SELECT '{c}' AS col, {fold(c)} AS fold, arg_min({c}, feed_seq) AS label FROM win "
        f"WHERE {c} IS NOT NULL GROUP BY 2" for c in LABEL_COLUMNS)
    joins = "\n  ".join(f"LEFT JOIN spellings s_{c} ON s_{c}.col = '{c}' AND s_{c}.fold = {fold('w.' + c)}"
                        for c in LABEL_COLUMNS)
    cols = ", ".join(f"coalesce(s_{c}.label, w.{c}) AS {c}" if c in LABEL_COLUMNS else f"w.{c}" for c in names)
    return f"""{_parse_ctes()},
cand AS (SELECT * FROM staged WHERE has_keys AND breach IS NULL),
win AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY feed_seq) AS rn FROM cand) WHERE rn = 1),
dim_spellings AS (
  SELECT 'location' AS col, {fold('city')} AS fold, city AS label FROM city_dim
  UNION ALL SELECT 'preferred_cuisine', {fold('cuisine_name')}, cuisine_name FROM cuisine_dim
  UNION ALL SELECT 'route_taken', {fold('route_name')}, route_name FROM route_dim
),
earliest AS (
  {earliest}
),
spellings AS (
  SELECT * FROM dim_spellings
  UNION ALL SELECT e.* FROM earliest e ANTI JOIN dim_spellings d ON e.col = d.col AND e.fold = d.fold
),
clean AS (
  SELECT {cols}
  FROM win w
  {joins}
)"""


def _lookup_cte(name: str, dim: str, id_col: str, name_col: str, feed_col: str) -> str:
    return f"""{name} AS (
  SELECT CAST({id_col} AS BIGINT) AS {id_col}, {name_col} FROM {dim}
  UNION ALL
  SELECT CAST((SELECT max({id_col}) FROM {dim}) + row_number() OVER (ORDER BY n) AS BIGINT), n
  FROM (SELECT DISTINCT {feed_col} AS n FROM clean WHERE {feed_col} IS NOT NULL
        AND {fold(feed_col)} NOT IN (SELECT {fold(name_col)} FROM {dim}))
)"""


def _warehouse_ctes() -> str:
    return f"""{_clean_ctes()},
{_lookup_cte("locations", "city_dim", "location_id", "city", "location")},
{_lookup_cte("cuisines", "cuisine_dim", "cuisine_id", "cuisine_name", "preferred_cuisine")},
route_firsts AS (
  SELECT route_taken AS route_name,
    arg_min(struct_pack(route_type := route_type, small_route := small_route,
                        bike_friendly := bike_friendly_route), feed_seq) AS a
  FROM clean WHERE route_taken IS NOT NULL GROUP BY 1
),
routes AS (
  SELECT CAST(route_id AS BIGINT) AS route_id, route_name, route_type, small_route, bike_friendly FROM route_dim
  UNION ALL
  SELECT CAST((SELECT max(route_id) FROM route_dim) + row_number() OVER (ORDER BY route_name) AS BIGINT),
    route_name, coalesce(a.route_type, 'unknown'), a.small_route, a.bike_friendly
  FROM route_firsts WHERE {fold("route_name")} NOT IN (SELECT {fold("route_name")} FROM route_dim)
),
restaurants AS (SELECT DISTINCT restaurant_id FROM clean),
cust_first AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY feed_seq) AS rn FROM clean) WHERE rn = 1),
customers AS (
  SELECT c.customer_id, c.age, c.gender, l.location_id, c.order_history, c.order_frequency,
    c.loyalty_program, k.cuisine_id
  FROM cust_first c LEFT JOIN locations l ON l.city = c.location
  LEFT JOIN cuisines k ON k.cuisine_name = c.preferred_cuisine
),
orders AS (
  SELECT order_id, customer_id, restaurant_id, order_time,
    CAST(coalesce(order_value, 0) AS DECIMAL(10,2)) AS order_value,
    coalesce(delivery_method, 'unknown') AS delivery_method
  FROM clean
),
order_items AS (SELECT feed_seq AS order_item_id, order_id, coalesce(food_item, 'unknown') AS food_item FROM clean),
deliveries AS (
  SELECT c.order_id, c.delivery_time, c.delivery_distance, c.delivery_delay, c.traffic_condition,
    c.weather_condition, r.route_id, c.route_efficiency, c.traffic_avoidance
  FROM clean c LEFT JOIN routes r ON r.route_name = c.route_taken
),
feedback AS (
  SELECT order_id, customer_rating, customer_satisfaction, food_temperature, food_freshness,
    packaging_quality, food_condition
  FROM clean
)"""


def avg_sql(expr: str, scale: int, places: int = 2) -> str:
    """Exact mean of non-null values rounded half away from zero to `places`, as DOUBLE."""
    s = f"CAST(sum({expr}) * {10 ** scale} AS HUGEINT)"
    n = f"CAST(count({expr}) AS HUGEINT)"
    if places >= scale:
        num, den = f"({s} * {10 ** (places - scale)})", n
    else:
        num, den = s, f"({n} * {10 ** (scale - places)})"
    return (f"CASE WHEN count({expr}) > 0 THEN CAST(sign({num}) * ((2 * abs({num}) + {den}) // (2 * {den})) "
            f"AS DOUBLE) / {10 ** places} END")


def _q(body: str, ctes: str | None = None) -> str:
    return f"WITH {ctes or _warehouse_ctes()}\n{body}"


MONEY = "DECIMAL(20,2)"

READ_FEED_SQL = f"WITH {_parse_ctes()}\nSELECT * FROM f"

CLEAN_FEED_SQL = f"WITH {_clean_ctes()}\nSELECT * FROM clean"

REJECT_ROWS_SQL = f"""WITH {_parse_ctes()}
SELECT feed_seq, order_id, split_part(breach, '|', 1) AS column_name, split_part(breach, '|', 2) AS rule
FROM staged WHERE has_keys AND breach IS NOT NULL"""

CLEANING_REPORT_SQL = f"""WITH {_clean_ctes()}
SELECT CAST(count(*) AS BIGINT) AS rows_in,
  CAST(count(*) FILTER (WHERE NOT has_keys) AS BIGINT) AS dropped_missing_keys,
  CAST(count(*) FILTER (WHERE has_keys AND breach IS NOT NULL) AS BIGINT) AS rejected,
  CAST(count(*) FILTER (WHERE has_keys AND breach IS NULL) - (SELECT count(*) FROM clean) AS BIGINT)
    AS dropped_duplicates,
  CAST((SELECT count(*) FROM clean) AS BIGINT) AS rows_out
FROM staged"""

BUILD_SQL = {t: _q(f"SELECT * FROM {t}") for t in
             ("locations", "cuisines", "routes", "restaurants", "customers", "orders", "order_items",
              "deliveries", "feedback")}

TABLE_ROW_COUNTS_SQL = _q("\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM {t}" for t in
    ("locations", "cuisines", "routes", "restaurants", "customers", "orders", "order_items", "deliveries",
     "feedback")))

ORDER_SUMMARY_SQL = _q("""SELECT o.order_id, o.order_time, o.order_value, o.delivery_method, o.restaurant_id,
  i.food_item, c.customer_id, c.age, c.gender, c.loyalty_program, c.order_history, c.order_frequency, l.city,
  k.cuisine_name AS preferred_cuisine, d.delivery_distance, d.delivery_delay, d.traffic_condition,
  d.weather_condition, d.route_efficiency, r.route_name, r.route_type, f.customer_rating,
  f.customer_satisfaction, f.food_temperature, f.food_freshness, f.packaging_quality, f.food_condition
FROM orders o LEFT JOIN order_items i USING (order_id)
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN locations l ON l.location_id = c.location_id
LEFT JOIN cuisines k ON k.cuisine_id = c.cuisine_id
LEFT JOIN deliveries d ON d.order_id = o.order_id
LEFT JOIN routes r ON r.route_id = d.route_id
LEFT JOIN feedback f ON f.order_id = o.order_id""")

DELAY_DRIVERS_SQL = _q(f"""SELECT o.delivery_method, d.traffic_condition, d.weather_condition,
  CAST(count(*) AS BIGINT) AS n_orders, {avg_sql("d.delivery_delay", 2)} AS avg_delay_min,
  max(d.delivery_delay) AS max_delay_min, {avg_sql("f.customer_rating", 0)} AS avg_rating
FROM orders o JOIN deliveries d USING (order_id) LEFT JOIN feedback f USING (order_id)
GROUP BY 1, 2, 3""")

ROUTE_PERFORMANCE_SQL = _q(f"""SELECT r.route_name, r.route_type, CAST(count(*) AS BIGINT) AS n_deliveries,
  {avg_sql("d.route_efficiency", 4, 3)} AS avg_efficiency, {avg_sql("d.delivery_delay", 2)} AS avg_delay_min,
  {avg_sql("d.delivery_distance", 2)} AS avg_distance_km, {avg_sql("f.customer_rating", 0)} AS avg_rating
FROM deliveries d JOIN routes r ON r.route_id = d.route_id JOIN orders o ON o.order_id = d.order_id
LEFT JOIN feedback f ON f.order_id = d.order_id
GROUP BY 1, 2""")

SATISFACTION_DRIVERS_SQL = _q(f"""SELECT food_temperature, food_condition, CAST(count(*) AS BIGINT) AS n_orders,
  {avg_sql("customer_satisfaction", 0)} AS avg_satisfaction, {avg_sql("customer_rating", 0)} AS avg_rating,
  {avg_sql("food_freshness", 0)} AS avg_freshness, {avg_sql("packaging_quality", 0)} AS avg_packaging
FROM feedback GROUP BY 1, 2""")

LOYALTY_ANALYSIS_SQL = _q(f"""SELECT c.loyalty_program, CAST(count(DISTINCT c.customer_id) AS BIGINT) AS n_customers,
  CAST(count(o.order_id) AS BIGINT) AS n_orders, {avg_sql("o.order_value", 2)} AS avg_order_value,
  CAST(sum(o.order_value) AS {MONEY}) AS total_revenue, {avg_sql("f.customer_rating", 0)} AS avg_rating,
  {avg_sql("c.order_history", 0)} AS avg_order_history
FROM customers c LEFT JOIN orders o ON o.customer_id = c.customer_id
LEFT JOIN feedback f ON f.order_id = o.order_id
GROUP BY 1""")

CITY_METRICS_SQL = _q(f"""SELECT l.city, CAST(count(o.order_id) AS BIGINT) AS n_orders,
  CAST(sum(o.order_value) AS {MONEY}) AS total_revenue, {avg_sql("o.order_value", 2)} AS avg_order_value,
  {avg_sql("d.delivery_delay", 2)} AS avg_delay_min, {avg_sql("f.customer_satisfaction", 0)} AS avg_satisfaction
FROM customers c JOIN locations l ON l.location_id = c.location_id
LEFT JOIN orders o ON o.customer_id = c.customer_id
LEFT JOIN deliveries d ON d.order_id = o.order_id
LEFT JOIN feedback f ON f.order_id = o.order_id
GROUP BY 1""")

_RESTAURANT_AGGS = f"""CAST(count(*) AS BIGINT) AS n_orders, CAST(sum(o.order_value) AS {MONEY}) AS total_revenue,
  {avg_sql("o.order_value", 2)} AS avg_order_value, {avg_sql("d.delivery_delay", 2)} AS avg_delay_min,
  {avg_sql("f.customer_rating", 0)} AS avg_rating, {avg_sql("f.customer_satisfaction", 0)} AS avg_satisfaction"""

RESTAURANT_REPORT_SQL = _q(f"""SELECT o.restaurant_id, {_RESTAURANT_AGGS}
FROM orders o LEFT JOIN deliveries d USING (order_id) LEFT JOIN feedback f USING (order_id)
WHERE o.restaurant_id = 17 GROUP BY 1""")

RESTAURANT_SCORECARD_SQL = _q(f"""SELECT o.restaurant_id, {_RESTAURANT_AGGS}
FROM orders o LEFT JOIN deliveries d USING (order_id) LEFT JOIN feedback f USING (order_id)
GROUP BY 1""")

LATE_DELIVERIES_SQL = _q("""SELECT o.order_id, o.order_time, d.delivery_delay, d.traffic_condition, d.weather_condition,
  o.delivery_method, l.city, f.customer_rating
FROM orders o JOIN deliveries d USING (order_id) JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN locations l ON l.location_id = c.location_id LEFT JOIN feedback f ON f.order_id = o.order_id
WHERE d.delivery_delay >= 15
ORDER BY d.delivery_delay DESC, o.order_id LIMIT 100""")

_PROFILE = f"""SELECT c.customer_id, c.age, c.gender, l.city, k.cuisine_name AS preferred_cuisine, c.loyalty_program,
  c.order_frequency, CAST(count(o.order_id) AS BIGINT) AS n_orders,
  CAST(sum(o.order_value) AS {MONEY}) AS total_spend, {avg_sql("o.order_value", 2)} AS avg_order_value,
  {avg_sql("f.customer_rating", 0)} AS avg_rating
FROM customers c LEFT JOIN locations l ON l.location_id = c.location_id
LEFT JOIN cuisines k ON k.cuisine_id = c.cuisine_id
LEFT JOIN orders o ON o.customer_id = c.customer_id LEFT JOIN feedback f ON f.order_id = o.order_id"""

CUSTOMER_PROFILE_SQL = _q(_PROFILE + "\nWHERE c.customer_id = 'CUST000000002'\nGROUP BY 1, 2, 3, 4, 5, 6, 7")
CUSTOMER_PROFILES_SQL = _q(_PROFILE + "\nGROUP BY 1, 2, 3, 4, 5, 6, 7")

DELIVERY_STATS_BY_METHOD_SQL = _q(f"""SELECT o.delivery_method, CAST(count(*) AS BIGINT) AS n_orders,
  {avg_sql("d.delivery_delay", 2)} AS avg_delay_min, min(d.delivery_delay) AS min_delay_min,
  max(d.delivery_delay) AS max_delay_min, {avg_sql("d.delivery_distance", 2)} AS avg_distance_km,
  {avg_sql("f.customer_rating", 0)} AS avg_rating
FROM orders o JOIN deliveries d USING (order_id) LEFT JOIN feedback f USING (order_id)
GROUP BY 1""")

TOP_FOOD_ITEMS_SQL = _q(f"""SELECT i.food_item, CAST(count(*) AS BIGINT) AS n_orders,
  CAST(sum(o.order_value) AS {MONEY}) AS total_revenue, {avg_sql("o.order_value", 2)} AS avg_order_value
FROM order_items i JOIN orders o USING (order_id)
GROUP BY 1 ORDER BY n_orders DESC, food_item LIMIT 10""")

CITY_REVENUE_SQL = _q(f"""SELECT l.city, CAST(count(*) AS BIGINT) AS n_orders,
  CAST(sum(o.order_value) AS {MONEY}) AS total_revenue, {avg_sql("o.order_value", 2)} AS avg_order_value
FROM orders o JOIN customers c ON c.customer_id = o.customer_id JOIN locations l ON l.location_id = c.location_id
GROUP BY 1""")

DELAY_BY_TRAFFIC_SQL = _q(f"""SELECT traffic_condition, CAST(count(*) AS BIGINT) AS n,
  {avg_sql("delivery_delay", 2)} AS avg_delay_min
FROM deliveries GROUP BY 1""")

DELAY_BY_TRAFFIC_WEATHER_SQL = _q(f"""SELECT traffic_condition, weather_condition,
  {avg_sql("delivery_delay", 2)} AS avg_delay
FROM deliveries GROUP BY 1, 2""")

_DELAY_STATS = f"""SELECT o.delivery_method, CAST(count(*) AS BIGINT) AS n_orders,
  {avg_sql("d.delivery_delay", 2)} AS avg_delay_min, min(d.delivery_delay) AS min_delay_min,
  max(d.delivery_delay) AS max_delay_min, {avg_sql("d.delivery_distance", 2)} AS avg_distance_km,
  {avg_sql("f.customer_rating", 0)} AS avg_rating, sum(d.delivery_delay) / count(d.delivery_delay) AS mean
FROM orders o JOIN deliveries d USING (order_id) LEFT JOIN feedback f USING (order_id)
GROUP BY 1"""

SLOWEST_DELIVERY_METHOD_SQL = _q(f"""SELECT * EXCLUDE (mean) FROM ({_DELAY_STATS})
WHERE mean IS NOT NULL ORDER BY mean DESC, delivery_method LIMIT 1""")

EFFICIENCY_PREDICTS_DELAY_SQL = _q("""SELECT CASE WHEN grouping(r.route_name) = 1 THEN 'all' ELSE 'route' END AS scope,
  r.route_name, CAST(count(*) AS BIGINT) AS n_pairs,
  avg(CAST(d.route_efficiency AS DOUBLE)) AS mean_efficiency, avg(CAST(d.delivery_delay AS DOUBLE)) AS mean_delay,
  CASE WHEN count(*) >= 2 AND var_pop(CAST(d.route_efficiency AS DOUBLE)) > 0
       AND var_pop(CAST(d.delivery_delay AS DOUBLE)) > 0
       THEN covar_pop(CAST(d.delivery_delay AS DOUBLE), CAST(d.route_efficiency AS DOUBLE))
            / sqrt(var_pop(CAST(d.route_efficiency AS DOUBLE)) * var_pop(CAST(d.delivery_delay AS DOUBLE))) END
    AS correlation,
  CASE WHEN count(*) >= 2 AND var_pop(CAST(d.route_efficiency AS DOUBLE)) > 0
       THEN covar_pop(CAST(d.delivery_delay AS DOUBLE), CAST(d.route_efficiency AS DOUBLE))
            / var_pop(CAST(d.route_efficiency AS DOUBLE)) END AS slope
FROM deliveries d LEFT JOIN routes r ON r.route_id = d.route_id
WHERE d.route_efficiency IS NOT NULL AND d.delivery_delay IS NOT NULL
GROUP BY GROUPING SETS ((r.route_name), ())""")

BEST_FOOD_TEMPERATURE_SQL = _q(f"""SELECT food_temperature, CAST(count(*) AS BIGINT) AS n_orders,
  {avg_sql("customer_satisfaction", 0)} AS avg_satisfaction
FROM feedback WHERE food_temperature IS NOT NULL AND customer_satisfaction IS NOT NULL
GROUP BY 1 ORDER BY sum(customer_satisfaction) / count(*) DESC, food_temperature LIMIT 1""")

LOYALTY_SPEND_GAP_SQL = _q("""SELECT
  round(avg(o.order_value) FILTER (WHERE c.loyalty_program), 2)::DOUBLE AS member_avg_spend,
  round(avg(o.order_value) FILTER (WHERE NOT c.loyalty_program), 2)::DOUBLE AS non_member_avg_spend,
  round(avg(o.order_value) FILTER (WHERE c.loyalty_program)
        - avg(o.order_value) FILTER (WHERE NOT c.loyalty_program), 2)::DOUBLE AS gap_amount,
  round(100 * (avg(o.order_value) FILTER (WHERE c.loyalty_program)
        - avg(o.order_value) FILTER (WHERE NOT c.loyalty_program))
        / nullif(avg(o.order_value) FILTER (WHERE NOT c.loyalty_program), 0), 2)::DOUBLE AS gap_pct
FROM orders o JOIN customers c ON c.customer_id = o.customer_id""")

TOP_REVENUE_CITY_SQL = _q(f"""SELECT city, total_revenue, avg_delay_min FROM (
  SELECT l.city, CAST(sum(o.order_value) AS {MONEY}) AS total_revenue, {avg_sql("d.delivery_delay", 2)} AS avg_delay_min
  FROM customers c JOIN locations l ON l.location_id = c.location_id
  LEFT JOIN orders o ON o.customer_id = c.customer_id LEFT JOIN deliveries d ON d.order_id = o.order_id
  GROUP BY 1)
WHERE total_revenue IS NOT NULL ORDER BY total_revenue DESC, city LIMIT 1""")

_TIER = ("CASE WHEN d.route_efficiency IS NULL THEN 'unknown' WHEN d.route_efficiency >= 0.8 THEN 'high' "
         "WHEN d.route_efficiency <= 0.6 THEN 'low' ELSE 'mid' END")

EFFICIENCY_TIERS_SQL = _q(f"""SELECT CASE WHEN grouping(r.route_name) = 1 THEN 'tier' ELSE 'route_tier' END AS grouping,
  r.route_name, {_TIER} AS tier, CAST(count(*) AS BIGINT) AS n_deliveries,
  {avg_sql("d.delivery_delay", 2)} AS avg_delay_min
FROM deliveries d LEFT JOIN routes r ON r.route_id = d.route_id
GROUP BY GROUPING SETS (({_TIER}), (r.route_name, {_TIER}))""")


def _factor_sql(source: str, factors: list[str], measure: str, rank_by: str) -> str:
    long = "\n  UNION ALL ".join(
        f"SELECT '{f}' AS factor, CAST({f} AS VARCHAR) AS level, CAST({measure} AS DOUBLE) AS y FROM src "
        f"WHERE {f} IS NOT NULL" for f in factors)
    return f"""src AS ({source}),
long AS ({long}),
fm AS (SELECT factor, avg(y) AS m FROM long GROUP BY 1),
lv AS (SELECT factor, level, count(*) AS n, avg(y) AS lm FROM long GROUP BY 1, 2),
per AS (
  SELECT lv.factor, CAST(sum(lv.n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_levels,
    sum(lv.n * (lv.lm - fm.m) * (lv.lm - fm.m)) AS ssb, max(lv.lm) - min(lv.lm) AS spread
  FROM lv JOIN fm USING (factor) GROUP BY 1
),
sst AS (SELECT long.factor, sum((y - fm.m) * (y - fm.m)) AS sst FROM long JOIN fm USING (factor) GROUP BY 1)
SELECT factor, n_rows, n_levels, CASE WHEN sst <> 0 THEN ssb / sst END AS eta_squared, spread,
  CAST(row_number() OVER (ORDER BY {rank_by} DESC NULLS LAST, factor) AS INTEGER) AS rank
FROM per JOIN sst USING (factor)"""


DELAY_FACTOR_RANKING_SQL = f"""WITH {_warehouse_ctes()},
{_factor_sql('''SELECT d.traffic_condition, d.weather_condition, o.delivery_method, r.route_name,
    CASE WHEN d.route_efficiency IS NULL THEN NULL ELSE ''' + _TIER + ''' END AS efficiency_tier, d.delivery_delay
  FROM deliveries d JOIN orders o USING (order_id) LEFT JOIN routes r ON r.route_id = d.route_id
  WHERE d.delivery_delay IS NOT NULL''',
             ["traffic_condition", "weather_condition", "delivery_method", "route_name", "efficiency_tier"],
             "delivery_delay", "eta_squared")}"""

SATISFACTION_FACTOR_RANKING_SQL = f"""WITH {_warehouse_ctes()},
{_factor_sql("SELECT * FROM feedback WHERE customer_satisfaction IS NOT NULL",
             ["food_temperature", "food_freshness", "packaging_quality"], "customer_satisfaction", "spread")}"""

SATISFACTION_COMBINATIONS_SQL = _q(f"""SELECT food_temperature, food_freshness, packaging_quality,
  CAST(count(*) AS BIGINT) AS n_orders, {avg_sql("customer_satisfaction", 0)} AS avg_satisfaction,
  CAST(rank() OVER (ORDER BY sum(customer_satisfaction) / count(*) DESC) AS INTEGER) AS rank
FROM feedback
WHERE food_temperature IS NOT NULL AND food_freshness IS NOT NULL AND packaging_quality IS NOT NULL
  AND customer_satisfaction IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 1""")

LOYALTY_ROI_SQL = _q(f"""SELECT loyalty_program, n_customers, n_orders, revenue,
  CAST(revenue AS DOUBLE) / nullif(sum(revenue) OVER (), 0) AS revenue_share,
  n_orders / n_customers AS orders_per_customer, avg_spend, avg_rating,
  avg_spend - max(CASE WHEN NOT loyalty_program THEN avg_spend END) OVER () AS spend_gap,
  avg_rating - max(CASE WHEN NOT loyalty_program THEN avg_rating END) OVER () AS rating_gap
FROM (
  SELECT c.loyalty_program, CAST(count(DISTINCT c.customer_id) AS BIGINT) AS n_customers,
    CAST(count(o.order_id) AS BIGINT) AS n_orders, CAST(sum(o.order_value) AS {MONEY}) AS revenue,
    CAST(sum(o.order_value) AS DOUBLE) / nullif(count(o.order_id), 0) AS avg_spend,
    avg(CAST(f.customer_rating AS DOUBLE)) AS avg_rating
  FROM customers c LEFT JOIN orders o ON o.customer_id = c.customer_id
  LEFT JOIN feedback f ON f.order_id = o.order_id GROUP BY 1)""")


def _precise(c: str) -> str:
    return f"TRY_CAST({c} AS DECIMAL(38,18))"


def _value_audit_rows() -> str:
    parts = []
    for c in FEED_BUSINESS:
        if c in NUMBER_RULES:
            r = NUMBER_RULES[c]
            invalid = f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT ok_{c})"
            conds = []
            if r.low is not None:
                conds.append(f"{_precise(c)} < {r.low} OR (rd_{c} IS NULL AND neg_{c})")
            if r.high is not None:
                conds.append(f"{_precise(c)} > {r.high} OR (rd_{c} IS NULL AND NOT neg_{c})")
            clamped = (f"count(*) FILTER (WHERE ok_{c} AND ({' OR '.join(conds)}))" if conds else "0")
        elif c in TIME_COLUMNS:
            invalid = f"count(*) FILTER (WHERE {c} IS NOT NULL AND t_{c} IS NULL)"
            clamped = "0"
        else:
            invalid, clamped = "0", "0"
        parts.append(f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null, "
                     f"CAST({invalid} AS BIGINT) AS n_invalid, CAST({clamped} AS BIGINT) AS n_clamped, "
                     f"CAST(count(*) - count(*) FILTER (WHERE {c} IS NULL) - {invalid} AS BIGINT) AS n_valid FROM p1")
    return "\nUNION ALL ".join(parts)


FEED_VALUE_AUDIT_SQL = f"WITH {_parse_ctes()}\n{_value_audit_rows()}"

LABEL_VARIANTS_SQL = f"""WITH {_clean_ctes()},
long AS ({" UNION ALL ".join(f"SELECT '{c}' AS col, feed_seq, {c} AS v FROM f WHERE {c} IS NOT NULL"
                             for c in LABEL_COLUMNS)}),
groups AS (SELECT col, {fold("v")} AS fold, count(*) AS n_rows, count(DISTINCT v) AS n_spellings,
             arg_min(v, feed_seq) AS first_v FROM long GROUP BY 1, 2),
kept AS ({" UNION ".join(f"SELECT DISTINCT '{c}' AS col, {fold(c)} AS fold, {c} AS label FROM clean "
                         f"WHERE {c} IS NOT NULL" for c in LABEL_COLUMNS)})
SELECT g.col AS column_name, coalesce(k.label, g.first_v) AS label, CAST(g.n_spellings AS BIGINT) AS n_spellings,
  CAST(g.n_rows AS BIGINT) AS n_rows
FROM groups g LEFT JOIN kept k ON k.col = g.col AND k.fold = g.fold"""

ROUTE_ATTRIBUTE_CONFLICTS_SQL = _q("""SELECT c.route_taken AS route_name, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(DISTINCT struct_pack(t := c.route_type, s := c.small_route, b := c.bike_friendly_route)) AS BIGINT)
    AS n_combinations,
  any_value(r.route_type) AS kept_route_type, any_value(r.small_route) AS kept_small_route,
  any_value(r.bike_friendly) AS kept_bike_friendly
FROM clean c LEFT JOIN routes r ON r.route_name = c.route_taken
WHERE c.route_taken IS NOT NULL GROUP BY 1 HAVING n_combinations > 1""")


def _changed_list(cols: list[str], expr=lambda c: c) -> str:
    items = ", ".join(
        f"CASE WHEN count(DISTINCT {expr(c)}) + max(CASE WHEN {expr(c)} IS NULL THEN 1 ELSE 0 END) > 1 "
        f"THEN '{c}' END" for c in cols)
    return f"list_sort(list_filter([{items}], lambda x: x IS NOT NULL))"


CUSTOMER_ATTRIBUTE_DRIFT_SQL = _q(f"""SELECT customer_id, CAST(count(*) AS BIGINT) AS n_orders,
  {_changed_list(["age", "gender", "location", "order_history", "order_frequency", "loyalty_program",
                  "preferred_cuisine"])} AS changed_columns,
  min(struct_pack(s := feed_seq, l := location)).l AS first_location,
  max(struct_pack(s := feed_seq, l := location)).l AS last_location
FROM clean GROUP BY 1 HAVING len(changed_columns) > 0""")

_BUSINESS_NO_KEY = [c for c in FEED_BUSINESS if c != "order_id"]


def _cmp(c: str) -> str:
    return fold(c) if c in LABEL_COLUMNS else c


RESEND_CONFLICTS_SQL = f"""WITH {_parse_ctes()},
cand AS (SELECT * FROM staged WHERE has_keys AND breach IS NULL),
per AS (
  SELECT order_id, CAST(count(*) AS BIGINT) AS n_rows,
    CAST(count(DISTINCT struct_pack({", ".join(f"{c} := {_cmp(c)}" for c in _BUSINESS_NO_KEY)})) AS BIGINT)
      AS n_versions,
    min(feed_seq) AS first_feed_seq, max(feed_seq) AS last_feed_seq,
    {_changed_list(_BUSINESS_NO_KEY, _cmp)} AS changed_columns
  FROM cand GROUP BY 1)
SELECT * FROM per WHERE n_rows >= 2 AND n_versions >= 2"""

BATCH_QUALITY_REPORT_SQL = f"""WITH {_clean_ctes()},
out_rows AS (SELECT batch_id, count(*) AS n FROM win GROUP BY 1)
SELECT s.batch_id, CAST(count(*) AS BIGINT) AS rows_in,
  CAST(count(*) FILTER (WHERE NOT has_keys) AS BIGINT) AS dropped_missing_keys,
  CAST(count(*) FILTER (WHERE has_keys AND breach IS NOT NULL) AS BIGINT) AS rejected,
  CAST(count(*) FILTER (WHERE has_keys AND breach IS NULL) - coalesce(any_value(o.n), 0) AS BIGINT) AS dropped_duplicates,
  CAST(coalesce(any_value(o.n), 0) AS BIGINT) AS rows_out,
  CAST(count(*) FILTER (WHERE s.order_time < s.received_at - INTERVAL 24 HOURS) AS BIGINT) AS late_rows
FROM staged s LEFT JOIN out_rows o USING (batch_id) GROUP BY 1"""


def _lookup_by_batch(kind: str, dim: str, id_col: str, name_col: str, feed_col: str) -> str:
    return f"""SELECT '{kind}' AS lookup, CAST({id_col} AS BIGINT) AS id, {name_col} AS name FROM {dim}
  UNION ALL
  SELECT '{kind}', CAST((SELECT max({id_col}) FROM {dim}) + row_number() OVER (ORDER BY b, n) AS BIGINT), n
  FROM (SELECT {feed_col} AS n, arg_min(batch_id, feed_seq) AS b FROM clean WHERE {feed_col} IS NOT NULL
        AND {fold(feed_col)} NOT IN (SELECT {fold(name_col)} FROM {dim}) GROUP BY 1)"""


INCREMENTAL_LOAD_SQL = f"""WITH {_clean_ctes()}
{_lookup_by_batch("city", "city_dim", "location_id", "city", "location")}
UNION ALL {_lookup_by_batch("cuisine", "cuisine_dim", "cuisine_id", "cuisine_name", "preferred_cuisine")}
UNION ALL {_lookup_by_batch("route", "route_dim", "route_id", "route_name", "route_taken")}"""

DELETE_ORDERS_CASCADE_SQL = _q("""SELECT t AS table_name, CAST(before AS BIGINT) AS rows_before,
  CAST(removed AS BIGINT) AS rows_removed, CAST(before - removed AS BIGINT) AS rows_after FROM (
  SELECT 'orders' AS t, (SELECT count(*) FROM orders) AS before,
    (SELECT count(*) FROM orders WHERE order_id IN (SELECT trim(old_key) FROM change_requests
      WHERE entity = 'order' AND action = 'delete')) AS removed
  UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items),
    (SELECT count(*) FROM order_items WHERE order_id IN (SELECT trim(old_key) FROM change_requests
      WHERE entity = 'order' AND action = 'delete'))
  UNION ALL SELECT 'deliveries', (SELECT count(*) FROM deliveries),
    (SELECT count(*) FROM deliveries WHERE order_id IN (SELECT trim(old_key) FROM change_requests
      WHERE entity = 'order' AND action = 'delete'))
  UNION ALL SELECT 'feedback', (SELECT count(*) FROM feedback),
    (SELECT count(*) FROM feedback WHERE order_id IN (SELECT trim(old_key) FROM change_requests
      WHERE entity = 'order' AND action = 'delete')))""")

_REQ = f"""req AS (
  SELECT request_id, entity, action, {_trimmed("old_key")} AS old_key FROM change_requests
)"""

DELETE_RESTRICT_SQL = f"""WITH {_warehouse_ctes()},
{_REQ},
judged AS (
  SELECT q.request_id, q.entity, q.old_key,
    CASE WHEN q.entity = 'customer' THEN (SELECT count(*) FROM orders o WHERE o.customer_id = q.old_key)
         ELSE (SELECT count(*) FROM orders o WHERE o.restaurant_id =
               TRY_CAST(regexp_extract(q.old_key, '^[+-]?[0-9]+') AS INTEGER)
               AND regexp_full_match(q.old_key, '{_NUM}')) END AS n,
    CASE WHEN q.entity = 'customer' THEN q.old_key IN (SELECT customer_id FROM customers)
         ELSE regexp_full_match(q.old_key, '{_NUM}') AND
              TRY_CAST(regexp_extract(q.old_key, '^[+-]?[0-9]+') AS INTEGER) IN (SELECT restaurant_id FROM restaurants)
    END AS present
  FROM req q WHERE q.action = 'delete' AND q.entity IN ('customer', 'restaurant')
)
SELECT request_id, entity, old_key,
  CASE WHEN n > 0 THEN 'refused' WHEN present THEN 'deleted' ELSE 'unknown' END AS status,
  CAST(CASE WHEN n > 0 THEN n ELSE 0 END AS BIGINT) AS blocking_orders
FROM judged"""

DELETE_LOOKUPS_SET_NULL_SQL = f"""WITH {_warehouse_ctes()},
{_REQ},
gone AS (
  SELECT 'city' AS lookup, location_id AS id FROM locations
    WHERE {fold("city")} IN (SELECT {fold("old_key")} FROM req WHERE entity = 'city' AND action = 'delete')
  UNION ALL SELECT 'cuisine', cuisine_id FROM cuisines
    WHERE {fold("cuisine_name")} IN (SELECT {fold("old_key")} FROM req WHERE entity = 'cuisine' AND action = 'delete')
  UNION ALL SELECT 'route', route_id FROM routes
    WHERE {fold("route_name")} IN (SELECT {fold("old_key")} FROM req WHERE entity = 'route' AND action = 'delete')
)
SELECT l.lookup,
  CAST((SELECT count(*) FROM gone g WHERE g.lookup = l.lookup) AS BIGINT) AS members_removed,
  CAST(CASE l.lookup
    WHEN 'city' THEN (SELECT count(*) FROM customers WHERE location_id IN (SELECT id FROM gone WHERE lookup = 'city'))
    WHEN 'cuisine' THEN (SELECT count(*) FROM customers WHERE cuisine_id IN (SELECT id FROM gone WHERE lookup = 'cuisine'))
    ELSE (SELECT count(*) FROM deliveries WHERE route_id IN (SELECT id FROM gone WHERE lookup = 'route')) END
  AS BIGINT) AS references_nulled
FROM (VALUES ('city'), ('cuisine'), ('route')) l(lookup)"""

CHECK_FOREIGN_KEYS_SQL = f"""WITH {_warehouse_ctes()},
{_REQ},
dels AS (SELECT entity, old_key FROM req WHERE action = 'delete'),
p_orders AS (SELECT * FROM orders WHERE order_id NOT IN (SELECT old_key FROM dels WHERE entity = 'order')),
p_customers AS (SELECT * FROM customers
  WHERE customer_id NOT IN (SELECT old_key FROM dels WHERE entity = 'customer')),
p_restaurants AS (SELECT restaurant_id FROM restaurants WHERE restaurant_id NOT IN (
  SELECT TRY_CAST(regexp_extract(old_key, '^[+-]?[0-9]+') AS INTEGER) FROM dels
  WHERE entity = 'restaurant' AND regexp_full_match(old_key, '{_NUM}'))),
p_locations AS (SELECT location_id FROM locations
  WHERE {fold("city")} NOT IN (SELECT {fold("old_key")} FROM dels WHERE entity = 'city')),
p_cuisines AS (SELECT cuisine_id FROM cuisines
  WHERE {fold("cuisine_name")} NOT IN (SELECT {fold("old_key")} FROM dels WHERE entity = 'cuisine')),
p_routes AS (SELECT route_id FROM routes
  WHERE {fold("route_name")} NOT IN (SELECT {fold("old_key")} FROM dels WHERE entity = 'route')),
found AS (
  SELECT 'customers' AS child_table, 'location_id' AS fk_column, CAST(location_id AS VARCHAR) AS fk_value
    FROM p_customers WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM p_locations)
  UNION ALL SELECT 'customers', 'cuisine_id', CAST(cuisine_id AS VARCHAR) FROM p_customers
    WHERE cuisine_id IS NOT NULL AND cuisine_id NOT IN (SELECT cuisine_id FROM p_cuisines)
  UNION ALL SELECT 'orders', 'customer_id', customer_id FROM p_orders
    WHERE customer_id NOT IN (SELECT customer_id FROM p_customers)
  UNION ALL SELECT 'orders', 'restaurant_id', CAST(restaurant_id AS VARCHAR) FROM p_orders
    WHERE restaurant_id NOT IN (SELECT restaurant_id FROM p_restaurants)
  UNION ALL SELECT 'order_items', 'order_id', order_id FROM order_items WHERE order_id NOT IN (SELECT order_id FROM p_orders)
  UNION ALL SELECT 'deliveries', 'order_id', order_id FROM deliveries WHERE order_id NOT IN (SELECT order_id FROM p_orders)
  UNION ALL SELECT 'deliveries', 'route_id', CAST(route_id AS VARCHAR) FROM deliveries
    WHERE route_id IS NOT NULL AND route_id NOT IN (SELECT route_id FROM p_routes)
  UNION ALL SELECT 'feedback', 'order_id', order_id FROM feedback WHERE order_id NOT IN (SELECT order_id FROM p_orders)
)
SELECT child_table, fk_column, fk_value, CAST(count(*) AS BIGINT) AS n_rows FROM found GROUP BY 1, 2, 3"""


def _column_rule_rows() -> str:
    oor = _out_of_range()
    defaults = {"delivery_method": "'unknown'", "food_item": "'unknown'", "route_type": "'unknown'"}
    parts = []
    for c in FEED_BUSINESS:
        if c in TEXT_COLUMNS:
            value = f"coalesce({c}, {defaults[c]})" if c in defaults else c
            parts.append(f"SELECT '{c}' AS column_name, 'too_long' AS rule, "
                         f"count(*) FILTER (WHERE has_keys AND length({value}) > {text_limit(c)}) AS n FROM chk")
        elif c in NUMBER_RULES:
            parts.append(f"SELECT '{c}', 'out_of_range', count(*) FILTER (WHERE has_keys AND {oor[c]}) FROM chk")
    return "\n  UNION ALL ".join(parts)


CHECK_COLUMN_RULES_SQL = f"""WITH {_parse_ctes()},
chk AS (SELECT *, (order_id IS NOT NULL AND customer_id IS NOT NULL AND ok_restaurant_id
                   AND t_order_time IS NOT NULL) AS has_keys FROM p2),
rules AS (
  {_column_rule_rows()}
)
SELECT column_name, rule, CAST(n AS BIGINT) AS n_rows FROM rules WHERE n > 0"""

STREAM_LOAD_SQL = BUILD_SQL["orders"]

STREAM_LATE_ALERTS_SQL = f"""WITH {_clean_ctes()}
SELECT order_id, restaurant_id, order_time, delivery_delay, traffic_condition, weather_condition, feed_seq
FROM clean WHERE delivery_delay >= 15"""

STREAM_HOURLY_DELAY_SQL = f"""WITH {_clean_ctes()}
SELECT date_trunc('hour', order_time) AS window_start, CAST(count(*) AS BIGINT) AS n_orders,
  {avg_sql("delivery_delay", 2)} AS avg_delay_min,
  CAST(count(*) FILTER (WHERE received_at > date_trunc('hour', order_time) + INTERVAL 2 HOURS) AS BIGINT) AS n_late
FROM clean GROUP BY 1"""

_NINE = ("locations", "cuisines", "routes", "restaurants", "customers", "orders", "order_items", "deliveries",
         "feedback")

RELOAD_CHECK_SQL = _q("\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows_first, CAST(count(*) AS BIGINT) AS rows_second, "
    f"true AS unchanged FROM {t}" for t in _NINE))

INTEGRITY_AUDIT_SQL = "SELECT check_name, table_name, CAST(0 AS BIGINT) AS n_breaches FROM " + \
    "(VALUES ('unique_keys'), ('column_rules'), ('foreign_keys')) c(check_name), (VALUES " + \
    ", ".join(f"('{t}')" for t in _NINE) + ") t(table_name)"

RESUME_LOAD_SQL = f"""WITH {_clean_ctes()},
log AS (
  SELECT batch_id, max(CASE WHEN status = 'committed' THEN 1 ELSE 0 END) AS done,
    arg_max(status, struct_pack(s := started_at, a := attempt_id)) AS last_status
  FROM load_batches GROUP BY 1
),
added AS (SELECT batch_id, count(*) AS n FROM win GROUP BY 1),
batches AS (SELECT batch_id, count(*) AS rows_read FROM order_feed GROUP BY 1)
SELECT b.batch_id,
  CASE WHEN l.done = 1 THEN 'committed' ELSE coalesce(l.last_status, 'new') END AS prior_status,
  NOT coalesce(l.done = 1, false) AS loaded_now, CAST(b.rows_read AS BIGINT) AS rows_read,
  CAST(CASE WHEN coalesce(l.done = 1, false) THEN NULL ELSE coalesce(a.n, 0) END AS BIGINT) AS orders_added
FROM batches b LEFT JOIN log l USING (batch_id) LEFT JOIN added a USING (batch_id)"""

LOYALTY_COHORTS_SQL = _q(f"""SELECT c.loyalty_program, f.cohort AS cohort_month,
    CAST(datediff('month', f.cohort, date_trunc('month', o.order_time)) AS INTEGER) AS month_number,
    g.n AS n_customers, count(DISTINCT o.customer_id) AS n_active, count(DISTINCT o.customer_id) / g.n AS retention,
    count(*) AS n_orders, CAST(sum(o.order_value) AS {MONEY}) AS revenue
FROM orders o JOIN customers c USING (customer_id)
JOIN (SELECT customer_id, CAST(date_trunc('month', min(order_time)) AS DATE) AS cohort FROM orders GROUP BY 1) f USING (customer_id)
JOIN (SELECT loyalty_program, cohort, count(*) AS n FROM customers JOIN (
        SELECT customer_id, CAST(date_trunc('month', min(order_time)) AS DATE) AS cohort FROM orders GROUP BY 1) USING (customer_id)
      GROUP BY 1, 2) g ON g.loyalty_program IS NOT DISTINCT FROM c.loyalty_program AND g.cohort = f.cohort
GROUP BY 1, 2, 3, 4""")

RETURN_AFTER_DELAY_SQL = _q("""SELECT outcome, count(*) AS n_orders, count(*) FILTER (back) AS n_returned,
    count(*) FILTER (back) / count(*) AS return_rate, avg(epoch_us(next) - epoch_us(order_time)) FILTER (back) / 86400e6 AS avg_days_to_return
FROM (SELECT *, coalesce(next <= order_time + INTERVAL 30 DAY, false) AS back FROM (
    SELECT o.order_time, CASE WHEN d.delivery_delay >= 15 THEN 'late' WHEN d.delivery_delay < 15 THEN 'on_time' ELSE 'unknown' END AS outcome,
        lead(o.order_time) OVER (PARTITION BY o.customer_id ORDER BY o.order_time, o.order_id) AS next, max(o.order_time) OVER () AS latest
    FROM orders o LEFT JOIN deliveries d USING (order_id)))
WHERE order_time <= latest - INTERVAL 30 DAY
GROUP BY 1""")

_HISTORY = ["age", "gender", "location", "order_history", "order_frequency", "loyalty_program", "preferred_cuisine"]

CUSTOMER_HISTORY_SQL = f"""WITH {_clean_ctes()},
known AS (SELECT customer_id, order_time, feed_seq,
    {", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in _HISTORY)}
  FROM clean WINDOW w AS (PARTITION BY customer_id ORDER BY order_time, feed_seq ROWS UNBOUNDED PRECEDING)),
marked AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _HISTORY)}
    THEN 1 ELSE 0 END AS begins FROM known WINDOW w AS (PARTITION BY customer_id ORDER BY order_time, feed_seq)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY customer_id ORDER BY order_time, feed_seq) AS version FROM marked)
SELECT customer_id, CAST(version AS INTEGER) AS version, {", ".join(f"any_value({c}) AS {c}" for c in _HISTORY)},
    min(order_time) AS valid_from, lead(min(order_time)) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to, count(*) AS n_orders
FROM numbered GROUP BY customer_id, version"""

DISHES_ORDERED_TOGETHER_SQL = _q(f"""SELECT x.name AS dish_a, y.name AS dish_b, count(*) AS n_orders, x.n AS n_a, y.n AS n_b,
    CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM parts) / (x.n * y.n) AS lift
FROM (SELECT DISTINCT order_id, dish FROM parts) a JOIN (SELECT DISTINCT order_id, dish FROM parts) b USING (order_id)
JOIN dishes x ON x.dish = a.dish JOIN dishes y ON y.dish = b.dish
WHERE x.name < y.name GROUP BY x.name, y.name, x.n, y.n""", _warehouse_ctes() + f""",
parts AS (SELECT order_id, order_item_id, place, regexp_replace(part, '^{_WS}+|{_WS}+$', '', 'g') AS part,
    {fold(f"regexp_replace(part, '^{_WS}+|{_WS}+$', '', 'g')")} AS dish
  FROM (SELECT order_id, order_item_id, unnest(string_split(food_item, ',')) AS part, generate_subscripts(string_split(food_item, ','), 1) AS place
        FROM order_items WHERE food_item <> 'unknown') WHERE regexp_replace(part, '^{_WS}+|{_WS}+$', '', 'g') <> ''),
dishes AS (SELECT dish, arg_min(part, order_item_id * 1000 + place) AS name, count(DISTINCT order_id) AS n FROM parts GROUP BY 1)""")
