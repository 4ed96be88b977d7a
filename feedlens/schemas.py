"""Schemas, feed names and fixed value lists of the post feeds."""

from __future__ import annotations

from pyspark.sql import types as T

# Feed short names, in the order the questions use them.
FEEDS = ("pin", "geo", "user")

# Message topic and record stream that carry each feed.
TOPIC_OF = {"pin": "studio.pin", "geo": "studio.geo", "user": "studio.user"}
STREAM_OF = {"pin": "feeds-studio-pin", "geo": "feeds-studio-geo", "user": "feeds-studio-user"}

# Topics archived for the batch job: the three feeds, nothing else.
FEED_TOPIC_PATTERN = r"^studio\.(pin|geo|user)$"

# Name of the post-id field inside each feed's JSON record.
KEY_FIELD = {"pin": "index", "geo": "ind", "user": "ind"}

# Declared payload schemas. Keys are 64-bit; the two small integers are 32-bit;
# timestamps travel as text and are parsed during cleaning.
RAW_PIN = T.StructType(
    [
        T.StructField("index", T.LongType()),
        T.StructField("unique_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("poster_name", T.StringType()),
        T.StructField("follower_count", T.StringType()),
        T.StructField("tag_list", T.StringType()),
        T.StructField("is_image_or_video", T.StringType()),
        T.StructField("image_src", T.StringType()),
        T.StructField("downloaded", T.IntegerType()),
        T.StructField("save_location", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)
RAW_GEO = T.StructType(
    [
        T.StructField("ind", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("country", T.StringType()),
    ]
)
RAW_USER = T.StructType(
    [
        T.StructField("ind", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("date_joined", T.StringType()),
    ]
)
RAW_SCHEMA = {"pin": RAW_PIN, "geo": RAW_GEO, "user": RAW_USER}

# Column order of the clean tables.
CLEAN_COLUMNS = {
    "pin": [
        "ind",
        "unique_id",
        "title",
        "description",
        "follower_count",
        "poster_name",
        "tag_list",
        "is_image_or_video",
        "image_src",
        "save_location",
        "category",
    ],
    "geo": ["ind", "country", "coordinates", "timestamp"],
    "user": ["ind", "user_name", "age", "date_joined"],
}

# Raw fields each clean column is made from, so a job that needs only some clean
# columns can parse only those fields of the payload.
CLEAN_INPUTS = {
    "pin": {
        "ind": ["index"],
        "unique_id": ["unique_id"],
        "title": ["title"],
        "description": ["description"],
        "follower_count": ["follower_count"],
        "poster_name": ["poster_name"],
        "tag_list": ["tag_list"],
        "is_image_or_video": ["is_image_or_video"],
        "image_src": ["image_src"],
        "save_location": ["save_location"],
        "category": ["category"],
    },
    "geo": {"ind": ["ind"], "country": ["country"], "coordinates": ["latitude", "longitude"], "timestamp": ["timestamp"]},
    "user": {"ind": ["ind"], "user_name": ["first_name", "last_name"], "age": ["age"], "date_joined": ["date_joined"]},
}

CLEAN_PIN = T.StructType(
    [
        T.StructField("ind", T.LongType()),
        T.StructField("unique_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("follower_count", T.IntegerType()),
        T.StructField("poster_name", T.StringType()),
        T.StructField("tag_list", T.StringType()),
        T.StructField("is_image_or_video", T.StringType()),
        T.StructField("image_src", T.StringType()),
        T.StructField("save_location", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)
CLEAN_GEO = T.StructType(
    [
        T.StructField("ind", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
CLEAN_USER = T.StructType(
    [
        T.StructField("ind", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("date_joined", T.TimestampType()),
    ]
)
CLEAN_SCHEMA = {"pin": CLEAN_PIN, "geo": CLEAN_GEO, "user": CLEAN_USER}

# Texts that mean "missing" in the post feed, per column. Matched exactly and
# case-sensitively against the whole value.
PIN_PLACEHOLDERS = {
    "title": ["No Title Data Available"],
    "description": ["No description available", "No description available Story format"],
    "poster_name": ["User Info Error"],
    "follower_count": ["User Info Error"],
    "tag_list": ["N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e"],
    "image_src": ["Image src error."],
}

# Marker in front of save locations.
SAVE_LOCATION_MARKER = "Local save in "

# Age bands: label, lowest age, highest age (None = no upper end). Both ends
# are included; ages under the first band and NULL ages get no label.
AGE_BANDS = [("18-24", 18, 24), ("25-35", 25, 35), ("36-50", 36, 50), ("50+", 51, None)]

# Wall-clock timestamp form used by every feed.
TIMESTAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ss"
