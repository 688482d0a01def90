"""Fixed schemas of the files the jobs read and write.

Every field is nullable: the raw files hold empty fields, and the jobs rely on
NULL to mean "missing".
"""

from pyspark.sql import types as T

# Raw daily readings: headerless CSV, one line per station, day and element.
RAW_OBSERVATION_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("observation", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("mflag", T.StringType()),
    T.StructField("qflag", T.StringType()),
    T.StructField("sflag", T.StringType()),
    T.StructField("obstime", T.StringType()),
])

# Raw readings as they land with an arrival time (the parquet landing table).
LANDED_OBSERVATION_SCHEMA = T.StructType(
    RAW_OBSERVATION_SCHEMA.fields + [T.StructField("received_at", T.TimestampType())])

# Hand-made city list: headerless CSV.
CITY_LIST_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("num_visitors", T.IntegerType()),
    T.StructField("station", T.StringType()),
    T.StructField("station_2", T.StringType()),
])

# Daily wide rows as the summary and model jobs read them: measures as floats.
DAILY_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("prcp", T.FloatType()),
    T.StructField("tmax", T.FloatType()),
    T.StructField("tmin", T.FloatType()),
    T.StructField("date", T.DateType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("num_visitors", T.IntegerType()),
    T.StructField("station_2", T.StringType()),
])

# Daily rows as the extract writes them: measures as integer tenths.
EXTRACT_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("prcp", T.IntegerType()),
    T.StructField("tmax", T.IntegerType()),
    T.StructField("tmin", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("num_visitors", T.IntegerType()),
])

CITY_KEYS = ["station", "city", "country", "num_visitors"]

# The three elements the summary and model use, with their wide column names.
ELEMENTS = {"TMAX": "tmax", "TMIN": "tmin", "PRCP": "prcp"}

# The city summary: each measure's mean per year, for the cities that have any.
SUMMARY_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("num_visitors", T.IntegerType()),
    *[T.StructField(f"avg_{m}_{y}", T.DoubleType()) for y in (2016, 2017) for m in ELEMENTS.values()],
])
