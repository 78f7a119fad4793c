"""Column layouts, table schemas and the business vocabulary of the listing ETL.

Everything here is data: the operators read these lists instead of spelling
column names inline, so a schema change is made in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 listing columns in table order, with their stored types.
LISTING_COLUMNS: list[tuple[str, T.DataType]] = [
    ("restaurant_id", T.LongType()),
    ("restaurant_name", T.StringType()),
    ("country_code", T.IntegerType()),
    ("city", T.StringType()),
    ("address", T.StringType()),
    ("locality", T.StringType()),
    ("locality_verbose", T.StringType()),
    ("longitude", T.StringType()),
    ("latitude", T.StringType()),
    ("cuisines", T.StringType()),
    ("average_cost_for_two", T.IntegerType()),
    ("currency", T.StringType()),
    ("has_table_booking", T.IntegerType()),
    ("has_online_delivery", T.IntegerType()),
    ("is_delivering_now", T.IntegerType()),
    ("switch_to_order_menu", T.IntegerType()),
    ("price_range", T.IntegerType()),
    ("aggregate_rating", T.StringType()),
    ("rating_text", T.StringType()),
    ("votes", T.StringType()),
]
LISTING_NAMES: list[str] = [name for name, _ in LISTING_COLUMNS]

# Text columns whose NULL the summary replaces with the placeholder 'NA'.
DEFAULTED_TEXT_COLUMNS: list[str] = [
    name for name, dtype in LISTING_COLUMNS if isinstance(dtype, T.StringType)
]
NA = "NA"

# The four 0/1 service flags of a listing.
FLAG_COLUMNS = ["has_table_booking", "has_online_delivery", "is_delivering_now", "switch_to_order_menu"]

RAW_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in LISTING_COLUMNS]
    + [T.StructField("filedate", T.IntegerType(), True)]
)
RAW_NAMES: list[str] = RAW_SCHEMA.fieldNames()

COUNTRY_SCHEMA = T.StructType(
    [T.StructField("country_code", T.IntegerType(), True), T.StructField("country", T.StringType(), True)]
)

# Columns the summary adds after the listing columns, in the published table's order.
SUMMARY_EXTRA_COLUMNS: list[tuple[str, T.DataType]] = [
    ("m_rating_colour", T.StringType()),
    ("m_cuisines", T.StringType()),
    ("create_datetime", T.TimestampType()),
    ("user_id", T.StringType()),
    ("p_filedate", T.IntegerType()),
    ("p_country_name", T.StringType()),
]
SUMMARY_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in LISTING_COLUMNS + SUMMARY_EXTRA_COLUMNS]
)
SUMMARY_NAMES: list[str] = SUMMARY_SCHEMA.fieldNames()
SUMMARY_PARTITIONS = ["p_filedate", "p_country_name"]

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.StringType(), True),
        T.StructField("job_step", T.StringType(), True),
        T.StructField("command", T.StringType(), True),
        T.StructField("start_time", T.TimestampType(), True),
        T.StructField("end_time", T.TimestampType(), True),
        T.StructField("job_status", T.StringType(), True),
    ]
)
RUN_LOG_NAMES: list[str] = RUN_LOG_SCHEMA.fieldNames()

# The three steps of the daily run, in the order they run.
JOB_STEPS = ["Json_to_Csv", "Load-CSV-To-Listing-Table", "Load-Listing-Summary-Table"]

# Cuisine keywords that classify a listing as Indian (case-sensitive substrings).
INDIAN_KEYWORDS = [
    "Andhra", "Goan", "Hyderabadi", "Bengali", "Bihari", "Indian", "Chettinad",
    "Gujarati", "Rajasthani", "Maharashtrian", "Mangalorean", "Mithai", "Mughlai", "Kerala",
]
INDIAN = "Indian"
WORLD = "World Cuisines"

# Rating bands: inclusive numeric range, the rating text that must accompany it, and the colour.
RATING_BANDS: list[tuple[float, float, str, str]] = [
    (1.9, 2.4, "Poor", "Red"),
    (2.5, 3.4, "Average", "Amber"),
    (3.5, 3.9, "Good", "Light Green"),
    (4.0, 4.4, "Very Good", "Green"),
    (4.5, 5.0, "Excellent", "Gold"),
    (0.0, 0.0, "Not rated", "NA"),
]

# First snapshot date of the feed: feed file N holds the snapshot FEED_FIRST_DATE + N - 1 days.
FEED_FIRST_DATE = "2019-06-09"

# Declared schema of one feed record.  Leaves are read as text and cast afterwards, so a
# quoted number or a type drift in one file gives NULL instead of failing the whole read.
_LOCATION = T.StructType(
    [
        T.StructField(n, T.StringType(), True)
        for n in ["country_id", "city", "address", "locality", "locality_verbose", "longitude", "latitude"]
    ]
)
_USER_RATING = T.StructType(
    [T.StructField(n, T.StringType(), True) for n in ["aggregate_rating", "rating_text", "rating_color", "votes"]]
)
_RESTAURANT = T.StructType(
    [
        T.StructField("R", T.StructType([T.StructField("res_id", T.StringType(), True)]), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("location", _LOCATION, True),
        T.StructField("cuisines", T.StringType(), True),
        T.StructField("average_cost_for_two", T.StringType(), True),
        T.StructField("currency", T.StringType(), True),
        T.StructField("has_table_booking", T.StringType(), True),
        T.StructField("has_online_delivery", T.StringType(), True),
        T.StructField("is_delivering_now", T.StringType(), True),
        T.StructField("switch_to_order_menu", T.StringType(), True),
        T.StructField("price_range", T.StringType(), True),
        T.StructField("user_rating", _USER_RATING, True),
    ]
)
FEED_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("results_found", T.IntegerType(), True),
        T.StructField("results_start", T.IntegerType(), True),
        T.StructField("results_shown", T.IntegerType(), True),
        T.StructField(
            "restaurants",
            T.ArrayType(T.StructType([T.StructField("restaurant", _RESTAURANT, True)]), True),
            True,
        ),
    ]
)

# Where each listing column sits inside a feed element (relative to `restaurant`).
FEED_PATHS: dict[str, str] = {
    "restaurant_id": "R.res_id",
    "restaurant_name": "name",
    "country_code": "location.country_id",
    "city": "location.city",
    "address": "location.address",
    "locality": "location.locality",
    "locality_verbose": "location.locality_verbose",
    "longitude": "location.longitude",
    "latitude": "location.latitude",
    "cuisines": "cuisines",
    "average_cost_for_two": "average_cost_for_two",
    "currency": "currency",
    "has_table_booking": "has_table_booking",
    "has_online_delivery": "has_online_delivery",
    "is_delivering_now": "is_delivering_now",
    "switch_to_order_menu": "switch_to_order_menu",
    "price_range": "price_range",
    "aggregate_rating": "user_rating.aggregate_rating",
    "rating_text": "user_rating.rating_text",
    "votes": "user_rating.votes",
}
