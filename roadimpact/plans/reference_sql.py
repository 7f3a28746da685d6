"""DuckDB SQL stating what each job returns, over the input tables as views.

Each constant is a complete query; the shared stages (curated feed, 5-minute
grid, crash events, matched pairs, windows, alignment) are written once as
common table expressions and prefixed to the queries that need them.  The
tests run these against the same Parquet files and compare with the jobs.
"""

CURATED_CTE = """
curated AS (
  SELECT sensor_id, ts, flow, occupancy, speed, ingested_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sensor_id, ts
      ORDER BY ingested_at DESC, flow DESC NULLS LAST, occupancy DESC NULLS LAST, speed DESC NULLS LAST) AS rn
    FROM detector_readings) WHERE rn = 1),
grid AS (
  SELECT sensor_id, make_timestamp(((epoch_us(ts) // 1000000 + 150) // 300) * 300 * 1000000) AS "Time",
         avg(flow) AS value, count(*) AS n_samples
  FROM curated WHERE isfinite(flow) GROUP BY 1, 2)"""

EVENTS_CTE = """
reports AS (SELECT DISTINCT ON (case_id) * FROM collisions ORDER BY case_id),
parsed AS (
  SELECT *, regexp_replace(collision_date, '^\\s+|\\s+$', '', 'g') AS d,
            regexp_replace(collision_time, '^\\s+|\\s+$', '', 'g') AS t,
            (latitude IS NULL OR longitude IS NULL OR (latitude = 0 AND longitude = 0)) AS no_place
  FROM reports),
events AS (
  SELECT case_id,
         CASE WHEN regexp_full_match(d, '\\d{4}-\\d{2}-\\d{2}') AND regexp_full_match(t, '\\d{2}:[0-5]\\d:[0-5]\\d')
              THEN try_strptime(d || ' ' || t, '%Y-%m-%d %H:%M:%S') END AS event_time,
         CASE WHEN no_place THEN NULL ELSE latitude END AS latitude,
         CASE WHEN no_place THEN NULL ELSE longitude END AS longitude,
         direction
  FROM parsed)"""


def _pairs_cte(max_m: float = 500.0, name: str = "pairs") -> str:
    return f"""
{name} AS (
  SELECT * FROM (
    SELECT s.ID, c.case_id, s.Lat AS lg_lat, s.Lng AS lg_lng, s.Fwy AS lg_road, c.direction,
           c.latitude AS sw_lat, c.longitude AS sw_lng,
           2 * 6371000.0 * asin(least(sqrt(
             pow(sin((radians(c.latitude) - radians(s.Lat)) / 2), 2)
             + cos(radians(s.Lat)) * cos(radians(c.latitude))
               * pow(sin((radians(c.longitude) - radians(s.Lng)) / 2), 2)), 1.0)) AS distance_m
    FROM (SELECT ID, Fwy, Lat, Lng,
                 CASE Direction WHEN 'N' THEN 'north' WHEN 'S' THEN 'south'
                                WHEN 'E' THEN 'east' WHEN 'W' THEN 'west' END AS word
          FROM sensor_meta) s
    JOIN (SELECT DISTINCT ON (case_id) case_id, latitude, longitude, direction FROM collisions) c
      ON c.direction = s.word AND abs(s.Lat - c.latitude) < 0.05 AND abs(s.Lng - c.longitude) < 0.05
     AND ((c.direction = 'north' AND s.Lat < c.latitude) OR (c.direction = 'south' AND s.Lat > c.latitude)
       OR (c.direction = 'east' AND s.Lng < c.longitude) OR (c.direction = 'west' AND s.Lng > c.longitude)))
  WHERE distance_m <= {max_m})"""


PAIRS_CTE = _pairs_cte()

WINDOW_CTE = """
win AS (
  SELECT g."Time", g.value, p.case_id, p.ID AS sensor_id, e.event_time
  FROM pairs p JOIN events e USING (case_id)
  JOIN grid g ON g.sensor_id = p.ID
   AND g."Time" BETWEEN e.event_time - INTERVAL 30 MINUTE AND e.event_time + INTERVAL 3 HOUR
  WHERE e.event_time >= TIMESTAMP '2017-01-01 00:00:00')"""

ALIGN_CTE = """
gaps AS (
  SELECT case_id, "Time", sensor_id,
         abs(epoch_us("Time") // 1000000 - epoch_us(event_time) // 1000000) AS gap FROM win),
chosen AS (
  SELECT case_id, "Time" AS t FROM (
    SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY gap, "Time", sensor_id) AS rn
    FROM gaps WHERE gap <= 150) WHERE rn = 1),
flagged AS (
  SELECT w."Time", w.value, w.case_id, w.sensor_id,
         CASE WHEN c.t IS NOT NULL AND w."Time" = c.t THEN 1 ELSE 0 END AS isCaseTime
  FROM win w LEFT JOIN chosen c USING (case_id)),
aligned AS (
  SELECT f."Time", f.value, f.case_id, f.sensor_id, k."Time" AS event_time,
         (epoch_us(f."Time") // 1000000 - epoch_us(k."Time") // 1000000) / 60.0 AS minute_diff
  FROM flagged f
  JOIN (SELECT case_id, sensor_id, "Time" FROM flagged WHERE isCaseTime = 1) k USING (case_id, sensor_id)),
pre AS (SELECT case_id, sensor_id, avg(value) AS pre_mean FROM aligned
        WHERE minute_diff BETWEEN -30 AND -5 GROUP BY 1, 2),
post AS (SELECT case_id, sensor_id, avg(value) AS post_mean FROM aligned
         WHERE minute_diff BETWEEN 0 AND 30 GROUP BY 1, 2),
delta AS (SELECT case_id, sensor_id, pre_mean, post_mean, post_mean - pre_mean AS delta_value
          FROM pre JOIN post USING (case_id, sensor_id)),
recovery AS (
  SELECT a.case_id, a.sensor_id, p.pre_mean, min(a.minute_diff) AS ttr_minutes
  FROM aligned a JOIN pre p USING (case_id, sensor_id)
  WHERE a.minute_diff > 0 AND a.value >= 0.9 * p.pre_mean AND a.value <= 1.1 * p.pre_mean
  GROUP BY 1, 2, 3)"""

CHAIN = "WITH" + CURATED_CTE + "," + EVENTS_CTE + "," + PAIRS_CTE + "," + WINDOW_CTE
ALIGNED_CHAIN = CHAIN + "," + ALIGN_CTE

CLEAN_WIN_CTE = """,
cwin AS (SELECT * FROM win WHERE isfinite(value))"""

CRASH_EVENTS_SQL = "WITH" + EVENTS_CTE + "\nSELECT case_id, event_time, latitude, longitude, direction FROM events"

CRASH_QUARANTINE_SQL = "WITH" + EVENTS_CTE + """,
checks AS (
  SELECT p.case_id, e.event_time, p.no_place, p.direction FROM parsed p JOIN events e USING (case_id))
SELECT case_id, 'bad_time' AS reason FROM checks WHERE event_time IS NULL
UNION ALL SELECT case_id, 'no_place' FROM checks WHERE no_place
UNION ALL SELECT case_id, 'before_2017' FROM checks WHERE event_time < TIMESTAMP '2017-01-01 00:00:00'
UNION ALL SELECT case_id, 'bad_direction' FROM checks
  WHERE direction IS NULL OR direction NOT IN ('north', 'south', 'east', 'west')"""

DIRECTION_WORDS_SQL = """
SELECT ID, w AS lg_direction_full,
       CASE w WHEN 'north' THEN 'south' WHEN 'south' THEN 'north' WHEN 'east' THEN 'west'
              WHEN 'west' THEN 'east' END AS opposite_direction
FROM (SELECT ID, CASE Direction WHEN 'N' THEN 'north' WHEN 'S' THEN 'south'
                                WHEN 'E' THEN 'east' WHEN 'W' THEN 'west' END AS w FROM sensor_meta)"""

CRASH_SENSOR_MATCH_SQL = "WITH" + PAIRS_CTE + "\nSELECT * FROM pairs"

CASE_SENSOR_TIMES_SQL = "WITH" + PAIRS_CTE + """
SELECT p.case_id, p.ID, c.collision_date, c.collision_time
FROM pairs p JOIN (SELECT DISTINCT ON (case_id) case_id, collision_date, collision_time FROM collisions) c
USING (case_id)"""

NEAREST_SENSOR_SQL = "WITH" + PAIRS_CTE + """
SELECT case_id, arg_min(ID, (distance_m, ID)) AS ID, min(distance_m) AS distance_m, count(*) AS n_sensors
FROM pairs GROUP BY case_id"""

MATCH_COUNTS_BY_RADIUS_SQL = "WITH" + ",".join(
    _pairs_cte(r, f"p{int(r)}") for r in (250.0, 500.0, 1000.0, 2000.0)) + "\n" + "\nUNION ALL\n".join(
    f"SELECT {r}::DOUBLE AS max_m, count(*) AS n_pairs, count(DISTINCT case_id) AS n_cases FROM p{int(r)}"
    for r in (250.0, 500.0, 1000.0, 2000.0))

PREVIEW_TOPN_SQL = """
SELECT case_id, collision_date, collision_time, latitude, longitude, direction, primary_road
FROM collisions ORDER BY case_id LIMIT 20"""

CURATED_READINGS_SQL = "WITH" + CURATED_CTE + "\nSELECT * FROM curated"

READINGS_QUARANTINE_SQL = """
SELECT sensor_id, ts, ingested_at, 'null_flow' AS reason FROM detector_readings WHERE flow IS NULL
UNION ALL SELECT sensor_id, ts, ingested_at, 'nonfinite_flow' FROM detector_readings WHERE NOT isfinite(flow)
UNION ALL SELECT sensor_id, ts, ingested_at, 'bad_occupancy' FROM detector_readings
  WHERE occupancy IS NOT NULL AND (NOT isfinite(occupancy) OR occupancy < 0 OR occupancy > 1)
UNION ALL SELECT sensor_id, ts, ingested_at, 'bad_speed' FROM detector_readings
  WHERE speed IS NOT NULL AND (NOT isfinite(speed) OR speed < 0)"""

CLEAN_NONFINITE_SQL = """
SELECT * FROM detector_readings WHERE isfinite(flow) AND isfinite(occupancy) AND isfinite(speed)"""

READINGS_5MIN_SQL = "WITH" + CURATED_CTE + "\nSELECT sensor_id, \"Time\", value, n_samples FROM grid"

CALENDAR_PARTS_SQL = "WITH" + CURATED_CTE + """
SELECT sensor_id, "Time", year("Time")::INT AS year, weekofyear("Time")::INT AS iso_week,
       hour("Time")::INT AS hour FROM grid"""

ORDERED_INDEX_SQL = """
SELECT row_number() OVER (ORDER BY ts, sensor_id, ingested_at, flow NULLS FIRST, occupancy NULLS FIRST,
                                   speed NULLS FIRST) AS row_index,
       sensor_id, ts, flow, occupancy, speed, ingested_at
FROM detector_readings"""

UNION_PARTS_SQL = "SELECT * FROM detector_readings"

CRASH_WINDOW_SQL = CHAIN + "\nSELECT * FROM win"

WINDOW_COUNTS_SQL = CHAIN + """
SELECT case_id, sensor_id, count(*) AS n_rows, count(*) FILTER (WHERE "Time" < event_time) AS n_before,
       count(*) FILTER (WHERE "Time" >= event_time) AS n_after, min("Time") AS first_time,
       max("Time") AS last_time
FROM win GROUP BY 1, 2"""

TIME_RELATION_SQL = CHAIN + """
SELECT case_id, sensor_id, "Time",
       CASE WHEN "Time" < event_time THEN 'before' WHEN "Time" > event_time THEN 'after'
            ELSE 'collision' END AS relation
FROM win"""

CRASH_TIME_FLAG_SQL = ALIGNED_CHAIN + "\nSELECT * FROM flagged"
EVENT_ALIGN_SQL = ALIGNED_CHAIN + "\nSELECT * FROM aligned"
IMPACT_DELTA_SQL = ALIGNED_CHAIN + "\nSELECT * FROM delta"
IMPACT_PROFILE_SQL = ALIGNED_CHAIN + "\nSELECT minute_diff, avg(value) AS avg_value FROM aligned GROUP BY 1 ORDER BY 1"
RECOVERY_TIME_SQL = ALIGNED_CHAIN + "\nSELECT * FROM recovery"

IMPACT_TOP_NEGATIVE_SQL = ALIGNED_CHAIN + """
SELECT row_number() OVER (ORDER BY delta_value, case_id, sensor_id)::INT AS rank, case_id, sensor_id,
       delta_value, case_id::VARCHAR || '_' || sensor_id::VARCHAR AS label
FROM delta WHERE delta_value IS NOT NULL ORDER BY rank LIMIT 20"""


def _histogram_sql(source: str, column: str, bins: int) -> str:
    return ALIGNED_CHAIN + f""",
vals AS (SELECT {column} AS v FROM {source} WHERE isfinite({column})),
rng AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
               CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
        FROM vals HAVING count(*) > 0),
binned AS (SELECT least(floor((v - lo) / ((hi - lo) / {bins}))::BIGINT + 1, {bins}) AS bin
           FROM vals, rng)
SELECT b.bin::INT AS bin, lo + (b.bin - 1) * ((hi - lo) / {bins}) AS lower,
       lo + b.bin * ((hi - lo) / {bins}) AS upper, coalesce(c.n, 0) AS count
FROM rng, range(1, {bins} + 1) AS b(bin)
LEFT JOIN (SELECT bin, count(*) AS n FROM binned GROUP BY bin) c ON c.bin = b.bin"""


DELTA_HISTOGRAM_SQL = _histogram_sql("delta", "delta_value", 50)
RECOVERY_HISTOGRAM_SQL = _histogram_sql("recovery", "ttr_minutes", 30)

SENSOR_IMPACT_SUMMARY_SQL = ALIGNED_CHAIN + """
SELECT d.sensor_id, count(*) AS n_cases, avg(d.delta_value) AS mean_delta, min(d.delta_value) AS min_delta,
       count(r.ttr_minutes) AS n_recovered, avg(r.ttr_minutes) AS mean_ttr
FROM delta d LEFT JOIN recovery r USING (case_id, sensor_id) GROUP BY d.sensor_id"""

IMPACT_BY_CONDITION_SQL = ALIGNED_CHAIN + """
SELECT c.weather_1, c.lighting, count(*) AS n_pairs, avg(d.delta_value) AS mean_delta,
       count(r.ttr_minutes) AS n_recovered, avg(r.ttr_minutes) AS mean_ttr
FROM delta d LEFT JOIN recovery r USING (case_id, sensor_id)
JOIN (SELECT DISTINCT ON (case_id) case_id, weather_1, lighting FROM collisions) c USING (case_id)
GROUP BY 1, 2"""

IMPACT_BY_DISTANCE_SQL = ALIGNED_CHAIN + """
SELECT CASE WHEN p.distance_m <= 100 THEN '0-100 m' WHEN p.distance_m <= 250 THEN '100-250 m'
            WHEN p.distance_m <= 500 THEN '250-500 m' ELSE 'over 500 m' END AS distance_band,
       count(*) AS n_pairs, avg(p.distance_m) AS mean_distance_m, avg(d.delta_value) AS mean_delta,
       count(r.ttr_minutes) AS n_recovered, avg(r.ttr_minutes) AS mean_ttr
FROM delta d LEFT JOIN recovery r USING (case_id, sensor_id)
JOIN pairs p ON p.case_id = d.case_id AND p.ID = d.sensor_id
GROUP BY 1"""

IMPACT_BY_SEVERITY_SQL = ALIGNED_CHAIN + """
SELECT c.collision_severity, count(*) AS n_pairs, count(DISTINCT d.case_id) AS n_cases,
       avg(c.party_count) AS mean_party_count, avg(d.delta_value) AS mean_delta,
       count(r.ttr_minutes) AS n_recovered, avg(r.ttr_minutes) AS mean_ttr
FROM delta d LEFT JOIN recovery r USING (case_id, sensor_id)
JOIN (SELECT DISTINCT ON (case_id) case_id, collision_severity, party_count FROM collisions) c USING (case_id)
GROUP BY 1"""

IMPACT_BY_WEEKDAY_SQL = ALIGNED_CHAIN + """
SELECT isodow(e.event_time)::int AS weekday, count(*) AS n_pairs, count(DISTINCT d.case_id) AS n_cases,
       avg(d.delta_value) AS mean_delta, count(r.ttr_minutes) AS n_recovered, avg(r.ttr_minutes) AS mean_ttr
FROM delta d LEFT JOIN recovery r USING (case_id, sensor_id)
JOIN events e USING (case_id)
GROUP BY 1"""

RECOVERY_SURVIVAL_SQL = ALIGNED_CHAIN + """,
judged AS (SELECT DISTINCT case_id, sensor_id FROM aligned WHERE minute_diff BETWEEN -30 AND -5),
ends AS (SELECT j.case_id, j.sensor_id, r.ttr_minutes FROM judged j LEFT JOIN recovery r USING (case_id, sensor_id))
SELECT m.minute::int AS minute, count(*) AS n_pairs,
       count(*) FILTER (WHERE e.ttr_minutes IS NULL OR e.ttr_minutes > m.minute) AS n_unrecovered,
       n_unrecovered / n_pairs AS share
FROM ends e, range(181) m(minute) GROUP BY 1"""

IMPACT_BY_HOUR_SQL = ALIGNED_CHAIN + """
SELECT hour(e.event_time) AS crash_hour, count(*) AS n_pairs, count(DISTINCT d.case_id) AS n_cases,
       avg(d.delta_value) AS mean_delta, count(r.ttr_minutes) AS n_recovered, avg(r.ttr_minutes) AS mean_ttr
FROM delta d LEFT JOIN recovery r USING (case_id, sensor_id)
JOIN events e USING (case_id)
GROUP BY 1"""

ASOF_CHECK_SQL = "WITH" + CURATED_CTE + "," + EVENTS_CTE + "," + PAIRS_CTE + """,
pe AS (SELECT p.case_id, p.ID AS sensor_id, e.event_time FROM pairs p LEFT JOIN events e USING (case_id)),
b AS (SELECT pe.case_id, pe.sensor_id, max(g."Time") AS time_before, arg_max(g.value, g."Time") AS value_before
      FROM pe JOIN grid g ON g.sensor_id = pe.sensor_id AND g."Time" < pe.event_time GROUP BY 1, 2),
a AS (SELECT pe.case_id, pe.sensor_id, min(g."Time") AS time_after, arg_min(g.value, g."Time") AS value_after
      FROM pe JOIN grid g ON g.sensor_id = pe.sensor_id AND g."Time" > pe.event_time GROUP BY 1, 2)
SELECT pe.case_id, pe.sensor_id, pe.event_time, b.time_before, b.value_before, a.time_after, a.value_after
FROM pe LEFT JOIN b USING (case_id, sensor_id) LEFT JOIN a USING (case_id, sensor_id)"""

CORR_INPUT_CTE = CLEAN_WIN_CTE + """,
ci AS (SELECT "Time", avg(value) AS avg_value, count(DISTINCT case_id) AS n_cases FROM cwin GROUP BY 1)"""

CORR_INPUT_SQL = CHAIN + CORR_INPUT_CTE + "\nSELECT * FROM ci"

PEARSON_CORR_SQL = CHAIN + CORR_INPUT_CTE + """
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_samp(avg_value) > 0 AND var_samp(n_cases) > 0
            THEN greatest(least(covar_samp(avg_value, n_cases)
                                / sqrt(var_samp(avg_value) * var_samp(n_cases)), 1.0), -1.0) END AS pearson_r
FROM ci"""

SPEARMAN_CORR_SQL = CHAIN + CORR_INPUT_CTE + """,
rk AS (SELECT rank() OVER (ORDER BY avg_value) + (count(*) OVER (PARTITION BY avg_value) - 1) / 2.0 AS rx,
              rank() OVER (ORDER BY n_cases) + (count(*) OVER (PARTITION BY n_cases) - 1) / 2.0 AS ry
       FROM ci)
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_samp(rx) > 0 AND var_samp(ry) > 0
            THEN greatest(least(covar_samp(rx, ry) / sqrt(var_samp(rx) * var_samp(ry)), 1.0), -1.0) END
         AS spearman_r
FROM rk"""

EVENT_STUDY_CTE = CLEAN_WIN_CTE + """,
starts AS (SELECT case_id, min("Time") AS start FROM cwin GROUP BY 1),
steps AS (SELECT case_id, k, start + k * INTERVAL 1 HOUR AS h FROM starts, range(-24, 25) AS r(k)),
hours AS (SELECT h, avg(w.value) AS traffic_value
          FROM (SELECT DISTINCT h FROM steps) s
          JOIN cwin w ON w."Time" >= s.h AND w."Time" < s.h + INTERVAL 1 HOUR GROUP BY h),
study AS (SELECT s.case_id, s.k::INT AS time_step, hrs.traffic_value FROM steps s JOIN hours hrs USING (h))"""

EVENT_STUDY_SQL = CHAIN + EVENT_STUDY_CTE + "\nSELECT * FROM study"
STUDY_PROFILE_SQL = CHAIN + EVENT_STUDY_CTE + "\nSELECT time_step, avg(traffic_value) AS avg_value FROM study GROUP BY 1"
MATRIX_CENTER_SQL = CHAIN + EVENT_STUDY_CTE + """
SELECT avg(m) AS center FROM (SELECT time_step, avg(traffic_value) AS m FROM study GROUP BY 1)"""


def _step_name(k: int) -> str:
    return "step_0" if k == 0 else (f"step_m{-k}" if k < 0 else f"step_p{k}")


EVENT_MATRIX_SQL = CHAIN + EVENT_STUDY_CTE + "\nSELECT case_id, " + ", ".join(
    f"max(traffic_value) FILTER (WHERE time_step = {k}) AS {_step_name(k)}" for k in range(-24, 25)
) + "\nFROM study GROUP BY case_id"

DID_CELLS_SQL = CHAIN + CLEAN_WIN_CTE + """,
cells AS (SELECT (year("Time") >= 2020)::INT AS treatment,
                 ("Time" >= TIMESTAMP '2020-01-01 00:00:00')::INT AS post, value, case_id FROM cwin)
SELECT treatment,
       avg(value) FILTER (WHERE post = 0) AS value_post0, avg(value) FILTER (WHERE post = 1) AS value_post1,
       CASE WHEN count(*) FILTER (WHERE post = 0) > 0
            THEN count(DISTINCT case_id) FILTER (WHERE post = 0) END AS cases_post0,
       CASE WHEN count(*) FILTER (WHERE post = 1) > 0
            THEN count(DISTINCT case_id) FILTER (WHERE post = 1) END AS cases_post1
FROM cells GROUP BY treatment"""

RISK_FEATURES_CTE = CLEAN_WIN_CTE + """,
feats AS (SELECT case_id, avg(value) AS mean_value, stddev_samp(value) AS std_value, max(value) AS max_value,
                 count(DISTINCT sensor_id) AS n_sensors
          FROM cwin GROUP BY 1 HAVING stddev_samp(value) IS NOT NULL)"""

RISK_FEATURES_SQL = CHAIN + RISK_FEATURES_CTE + "\nSELECT * FROM feats"

RISK_ZSCORE_SQL = CHAIN + RISK_FEATURES_CTE + """,
m AS (SELECT avg(mean_value) a1, stddev_pop(mean_value) s1, avg(std_value) a2, stddev_pop(std_value) s2,
             avg(max_value) a3, stddev_pop(max_value) s3, avg(n_sensors) a4, stddev_pop(n_sensors) s4 FROM feats)
SELECT case_id,
       CASE WHEN s1 = 0 THEN 0.0 ELSE (mean_value - a1) / s1 END AS z_mean,
       CASE WHEN s2 = 0 THEN 0.0 ELSE (std_value - a2) / s2 END AS z_std,
       CASE WHEN s3 = 0 THEN 0.0 ELSE (max_value - a3) / s3 END AS z_max,
       CASE WHEN s4 = 0 THEN 0.0 ELSE (n_sensors - a4) / s4 END AS z_sensors
FROM feats, m"""

ML_TABLE_BUILD_SQL = CHAIN + """
SELECT w.case_id, w.sensor_id, w."Time", w.value, r.population, r.distance, r.intersection, r.weather_1,
       r.ramp_intersection, r.tow_away, r.collision_severity, r.killed_victims, r.party_count, r.road_surface,
       r.road_condition_1, r.lighting, r.truck_collision, r.primary_ramp, w.event_time
FROM win w JOIN reports r USING (case_id)"""

PANEL_TO_LONG_SQL = """
SELECT "Time", replace(k, 'sensor_', '')::BIGINT AS sensor_id, v::DOUBLE AS value
FROM (SELECT * EXCLUDE ("index") FROM traffic_panel)
     UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^sensor_[0-9]+$')))"""

HALF_YEAR_KEY_SQL = """
SELECT "index", "Time",
       lpad(year("Time")::VARCHAR, 4, '0')
       || CASE WHEN "Time" < make_timestamp(year("Time"), 7, 2, 12, 0, 0) THEN '_part1' ELSE '_part2' END
         AS half_year
FROM traffic_panel"""

PANEL_INDEX_SPLIT_SQL = """
SELECT "Time", row_number() OVER (ORDER BY "Time") AS row_index,
       CASE WHEN row_number() OVER (ORDER BY "Time") <= (count(*) OVER ()) // 2 THEN 1 ELSE 2 END AS part
FROM traffic_panel"""

CRASH_WINDOW_PANEL_SQL = "WITH" + EVENTS_CTE + "," + PAIRS_CTE + """,
long AS (SELECT "Time", replace(k, 'sensor_', '')::BIGINT AS sensor_id, v::DOUBLE AS value
         FROM (SELECT * EXCLUDE ("index") FROM traffic_panel)
              UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^sensor_[0-9]+$'))))
SELECT l."Time", l.value, p.case_id, p.ID AS sensor_id
FROM pairs p JOIN events e USING (case_id)
JOIN long l ON l.sensor_id = p.ID
 AND l."Time" BETWEEN e.event_time - INTERVAL 30 MINUTE AND e.event_time + INTERVAL 3 HOUR
WHERE e.event_time >= TIMESTAMP '2017-01-01 00:00:00'"""


def sql_by_query() -> dict[str, str]:
    """Reference SQL keyed by job name, for every job whose result SQL can state exactly."""
    return {
        "crash_events": CRASH_EVENTS_SQL,
        "crash_quarantine": CRASH_QUARANTINE_SQL,
        "direction_words": DIRECTION_WORDS_SQL,
        "crash_sensor_match": CRASH_SENSOR_MATCH_SQL,
        "case_sensor_times": CASE_SENSOR_TIMES_SQL,
        "nearest_sensor": NEAREST_SENSOR_SQL,
        "match_counts_by_radius": MATCH_COUNTS_BY_RADIUS_SQL,
        "preview_topn": PREVIEW_TOPN_SQL,
        "csv_roundtrip": CRASH_EVENTS_SQL,
        "readings_upsert": CURATED_READINGS_SQL,
        "readings_quarantine": READINGS_QUARANTINE_SQL,
        "clean_nonfinite": CLEAN_NONFINITE_SQL,
        "readings_5min": READINGS_5MIN_SQL,
        "calendar_parts": CALENDAR_PARTS_SQL,
        "ordered_index": ORDERED_INDEX_SQL,
        "union_parts": UNION_PARTS_SQL,
        "crash_window": CRASH_WINDOW_SQL,
        "window_counts": WINDOW_COUNTS_SQL,
        "time_relation": TIME_RELATION_SQL,
        "crash_time_flag": CRASH_TIME_FLAG_SQL,
        "event_align": EVENT_ALIGN_SQL,
        "impact_delta": IMPACT_DELTA_SQL,
        "impact_profile": IMPACT_PROFILE_SQL,
        "recovery_time": RECOVERY_TIME_SQL,
        "impact_top_negative": IMPACT_TOP_NEGATIVE_SQL,
        "delta_histogram": DELTA_HISTOGRAM_SQL,
        "recovery_histogram": RECOVERY_HISTOGRAM_SQL,
        "sensor_impact_summary": SENSOR_IMPACT_SUMMARY_SQL,
        "impact_by_condition": IMPACT_BY_CONDITION_SQL,
        "impact_by_distance": IMPACT_BY_DISTANCE_SQL,
        "impact_by_severity": IMPACT_BY_SEVERITY_SQL,
        "impact_by_hour": IMPACT_BY_HOUR_SQL,
        "impact_by_weekday": IMPACT_BY_WEEKDAY_SQL,
        "recovery_survival": RECOVERY_SURVIVAL_SQL,
        "asof_check": ASOF_CHECK_SQL,
        "ml_table_build": ML_TABLE_BUILD_SQL,
        "panel_to_long": PANEL_TO_LONG_SQL,
        "half_year_key": HALF_YEAR_KEY_SQL,
        "panel_index_split": PANEL_INDEX_SPLIT_SQL,
        "crash_window_panel": CRASH_WINDOW_PANEL_SQL,
        "readings_stream_ingest": CURATED_READINGS_SQL,
        "stream_5min_flow": READINGS_5MIN_SQL,
        "stream_crash_windows": CRASH_WINDOW_SQL,
        "stream_impact_delta": IMPACT_DELTA_SQL,
        "stream_crash_match": CRASH_SENSOR_MATCH_SQL,
    }
