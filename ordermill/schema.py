"""Column metadata of the landed feed and the nine warehouse tables.

The feed's business columns are listed in feed order; that order decides which
breach of a row is reported first.  Warehouse schemas are Spark DDL strings,
first column the primary key.
"""

from __future__ import annotations

from dataclasses import dataclass

# Bookkeeping columns the landing process adds to every feed row.
FEED_META = ["feed_seq", "batch_id", "received_at"]

# The 31 business columns of the feed, in feed order.
FEED_BUSINESS = [
    "order_id", "customer_id", "restaurant_id", "order_time", "delivery_time",
    "age", "gender", "location", "order_history", "order_frequency",
    "loyalty_program", "preferred_cuisine", "order_value", "delivery_method",
    "food_item", "delivery_distance", "delivery_delay", "traffic_condition",
    "weather_condition", "route_taken", "route_type", "small_route",
    "bike_friendly_route", "route_efficiency", "traffic_avoidance",
    "customer_rating", "customer_satisfaction", "food_temperature",
    "food_freshness", "packaging_quality", "food_condition",
]

FEED_COLUMNS = FEED_META + FEED_BUSINESS

KEY_COLUMNS = ["order_id", "customer_id", "restaurant_id", "order_time"]
TIME_COLUMNS = ["order_time", "delivery_time"]
FLAG_COLUMNS = ["loyalty_program", "small_route", "bike_friendly_route", "traffic_avoidance"]
ID_COLUMNS = ["order_id", "customer_id"]

# Text columns that name a label; spellings that fold together are one label.
LABEL_COLUMNS = [
    "gender", "location", "order_frequency", "preferred_cuisine", "delivery_method",
    "food_item", "traffic_condition", "weather_condition", "route_taken", "route_type",
    "food_temperature", "food_condition",
]


@dataclass(frozen=True)
class NumberRule:
    """How a numeric feed column is parsed: integer (truncated) or decimal (rounded)."""

    precision: int
    scale: int
    low: int | None = None
    high: int | None = None

    @property
    def is_integer(self) -> bool:
        """Scale 0 means a 32-bit integer column, truncated toward zero."""
        return self.scale == 0


INT32 = 10  # digits of a 32-bit integer

NUMBER_RULES: dict[str, NumberRule] = {
    "restaurant_id": NumberRule(INT32, 0),
    "age": NumberRule(INT32, 0, 0, 120),
    "order_history": NumberRule(INT32, 0),
    "order_value": NumberRule(10, 2, 0, None),
    "delivery_distance": NumberRule(8, 2, 0, None),
    "delivery_delay": NumberRule(8, 2),
    "route_efficiency": NumberRule(8, 4, 0, 1),
    "customer_rating": NumberRule(INT32, 0),
    "customer_satisfaction": NumberRule(INT32, 0),
    "food_freshness": NumberRule(INT32, 0),
    "packaging_quality": NumberRule(INT32, 0),
}

# Character limits of the warehouse's text columns.
TEXT_LIMITS: dict[str, int] = {
    "order_id": 20, "customer_id": 20, "gender": 20,
    "location": 100, "preferred_cuisine": 100, "food_item": 150,
}
DEFAULT_TEXT_LIMIT = 50
TEXT_COLUMNS = [c for c in FEED_BUSINESS if c in ID_COLUMNS or c in LABEL_COLUMNS]


def text_limit(column: str) -> int:
    return TEXT_LIMITS.get(column, DEFAULT_TEXT_LIMIT)


# Not-null columns that get a default instead of failing the row.

CLEAN_SCHEMA = (
    "feed_seq bigint, batch_id bigint, received_at timestamp_ntz, order_id string, "
    "customer_id string, restaurant_id int, order_time timestamp_ntz, delivery_time timestamp_ntz, "
    "age int, gender string, location string, order_history int, order_frequency string, "
    "loyalty_program boolean, preferred_cuisine string, order_value decimal(10,2), "
    "delivery_method string, food_item string, delivery_distance decimal(8,2), "
    "delivery_delay decimal(8,2), traffic_condition string, weather_condition string, "
    "route_taken string, route_type string, small_route boolean, bike_friendly_route boolean, "
    "route_efficiency decimal(8,4), traffic_avoidance boolean, customer_rating int, "
    "customer_satisfaction int, food_temperature string, food_freshness int, "
    "packaging_quality int, food_condition string"
)

TABLE_SCHEMAS: dict[str, str] = {
    "locations": "location_id bigint, city string",
    "cuisines": "cuisine_id bigint, cuisine_name string",
    "routes": "route_id bigint, route_name string, route_type string, small_route boolean, bike_friendly boolean",
    "restaurants": "restaurant_id int",
    "customers": (
        "customer_id string, age int, gender string, location_id bigint, order_history int, "
        "order_frequency string, loyalty_program boolean, cuisine_id bigint"
    ),
    "orders": (
        "order_id string, customer_id string, restaurant_id int, order_time timestamp_ntz, "
        "order_value decimal(10,2), delivery_method string"
    ),
    "order_items": "order_item_id bigint, order_id string, food_item string",
    "deliveries": (
        "order_id string, delivery_time timestamp_ntz, delivery_distance decimal(8,2), "
        "delivery_delay decimal(8,2), traffic_condition string, weather_condition string, "
        "route_id bigint, route_efficiency decimal(8,4), traffic_avoidance boolean"
    ),
    "feedback": (
        "order_id string, customer_rating int, customer_satisfaction int, food_temperature string, "
        "food_freshness int, packaging_quality int, food_condition string"
    ),
}

TABLE_NAMES = list(TABLE_SCHEMAS)

# Primary keys, plus the unique lookup names.
PRIMARY_KEYS: dict[str, list[str]] = {
    "locations": ["location_id"],
    "cuisines": ["cuisine_id"],
    "routes": ["route_id"],
    "restaurants": ["restaurant_id"],
    "customers": ["customer_id"],
    "orders": ["order_id"],
    "order_items": ["order_id", "food_item"],
    "deliveries": ["order_id"],
    "feedback": ["order_id"],
}
UNIQUE_NAMES: dict[str, str] = {"locations": "city", "cuisines": "cuisine_name", "routes": "route_name"}


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_column: str
    on_delete: str


FOREIGN_KEYS = [
    ForeignKey("customers", "location_id", "locations", "location_id", "set_null"),
    ForeignKey("customers", "cuisine_id", "cuisines", "cuisine_id", "set_null"),
    ForeignKey("orders", "customer_id", "customers", "customer_id", "restrict"),
    ForeignKey("orders", "restaurant_id", "restaurants", "restaurant_id", "restrict"),
    ForeignKey("order_items", "order_id", "orders", "order_id", "cascade"),
    ForeignKey("deliveries", "order_id", "orders", "order_id", "cascade"),
    ForeignKey("deliveries", "route_id", "routes", "route_id", "set_null"),
    ForeignKey("feedback", "order_id", "orders", "order_id", "cascade"),
]

# Not-null columns of each table (besides the primary key).
NOT_NULL: dict[str, list[str]] = {
    "locations": ["location_id", "city"],
    "cuisines": ["cuisine_id", "cuisine_name"],
    "routes": ["route_id", "route_name", "route_type", "small_route", "bike_friendly"],
    "restaurants": ["restaurant_id"],
    "customers": ["customer_id", "loyalty_program"],
    "orders": ["order_id", "customer_id", "restaurant_id", "order_time", "order_value", "delivery_method"],
    "order_items": ["order_item_id", "order_id", "food_item"],
    "deliveries": ["order_id"],
    "feedback": ["order_id"],
}


def ddl_columns(ddl: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a Spark DDL column list; commas inside parentheses stay with the type."""
    import re

    parts = re.split(r",\s*(?![^()]*\))", ddl.strip())
    return [tuple(p.strip().split(None, 1)) for p in parts if p.strip()]


def ddl_names(ddl: str) -> list[str]:
    return [name for name, _ in ddl_columns(ddl)]
