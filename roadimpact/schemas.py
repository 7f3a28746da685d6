"""Fixed schemas of the input tables and of the tables the jobs hand on.

Inputs are always read with these schemas, never inferred, so column types do
not depend on the data that happens to be in a file.
"""

from pyspark.sql import types as T

COLLISIONS = T.StructType([
    T.StructField("case_id", T.LongType()),
    T.StructField("collision_date", T.StringType()),
    T.StructField("collision_time", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("direction", T.StringType()),
    T.StructField("primary_road", T.StringType()),
    T.StructField("secondary_road", T.StringType()),
    T.StructField("county_location", T.StringType()),
    T.StructField("population", T.StringType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("intersection", T.StringType()),
    T.StructField("weather_1", T.StringType()),
    T.StructField("road_surface", T.StringType()),
    T.StructField("road_condition_1", T.StringType()),
    T.StructField("lighting", T.StringType()),
    T.StructField("ramp_intersection", T.StringType()),
    T.StructField("primary_ramp", T.StringType()),
    T.StructField("truck_collision", T.StringType()),
    T.StructField("tow_away", T.StringType()),
    T.StructField("collision_severity", T.IntegerType()),
    T.StructField("killed_victims", T.IntegerType()),
    T.StructField("party_count", T.IntegerType()),
])

SENSOR_META = T.StructType([
    T.StructField("ID", T.LongType()),
    T.StructField("Fwy", T.StringType()),
    T.StructField("Direction", T.StringType()),
    T.StructField("District", T.IntegerType()),
    T.StructField("County", T.StringType()),
    T.StructField("Lat", T.DoubleType()),
    T.StructField("Lng", T.DoubleType()),
    T.StructField("Lanes", T.IntegerType()),
    T.StructField("Type", T.StringType()),
])

DETECTOR_READINGS = T.StructType([
    T.StructField("sensor_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("flow", T.DoubleType()),
    T.StructField("occupancy", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

CRASH_EVENTS = T.StructType([
    T.StructField("case_id", T.LongType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("direction", T.StringType()),
])

MATCHED_PAIRS = T.StructType([
    T.StructField("ID", T.LongType()),
    T.StructField("case_id", T.LongType()),
    T.StructField("lg_lat", T.DoubleType()),
    T.StructField("lg_lng", T.DoubleType()),
    T.StructField("lg_road", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("sw_lat", T.DoubleType()),
    T.StructField("sw_lng", T.DoubleType()),
    T.StructField("distance_m", T.DoubleType()),
])

IMPACT_REVISIONS = T.StructType([
    T.StructField("case_id", T.LongType()),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("delta_value", T.DoubleType()),
])

# Attributes of a crash that the traffic model uses.
CATEGORICAL_ATTRIBUTES = [
    "weather_1", "road_surface", "road_condition_1", "lighting", "truck_collision",
    "primary_ramp", "ramp_intersection", "intersection", "tow_away",
]
NUMERIC_ATTRIBUTES = ["population", "distance", "killed_victims", "party_count", "collision_severity"]

# Order of the attribute columns in the model table.
MODEL_TABLE_ATTRIBUTES = [
    "population", "distance", "intersection", "weather_1", "ramp_intersection", "tow_away",
    "collision_severity", "killed_victims", "party_count", "road_surface", "road_condition_1",
    "lighting", "truck_collision", "primary_ramp",
]
