"""Table schemas and shared column names."""

from pyspark.sql import types as T

TICKS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("category", T.StringType()),
])

SNAPSHOT_TEXT = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])

SNAPSHOT = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("timestamp", T.TimestampNTZType()),
])

MARKETS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("base_asset", T.StringType()),
    T.StructField("quote_asset", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("price_decimals", T.IntegerType()),
    T.StructField("listed_at", T.TimestampNTZType()),
])

FETCH_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("requested", T.IntegerType()),
    T.StructField("collector", T.StringType()),
    T.StructField("url_template", T.StringType()),
])

QUOTE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("requested_symbol", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

# Classified ticks made from accepted quote responses, keyed by response.
INGESTED_TICKS = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("category", T.StringType()),
])

TICK_COLUMNS = [f.name for f in TICKS.fields]

# The two stored categories.
SOLID = "solid"
MEME = "meme"
