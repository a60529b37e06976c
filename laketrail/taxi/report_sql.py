"""Plain SQL statements of what the trip queries compute, written for DuckDB
over the landed tables registered as views under their table names
(green_trips, yellow_trips, taxi_zones, payment_types, green_csv_lines,
green_trip_changes).  The tests run each next to its Spark query and
compare the results as bags of rows.

Clock values are taken in UTC; durations subtract whole epoch seconds.
"""

# Clean green trips: filter, fill, de-duplicate, period, project, derive.
CLEAN_GREEN_CTE = """
green_filled AS (
    SELECT VendorId, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
           COALESCE(RatecodeID, 1) AS RatecodeID, PULocationID, DOLocationID, passenger_count,
           trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
           improvement_surcharge, total_amount, COALESCE(payment_type, 5) AS payment_type, trip_type
    FROM green_trips
    WHERE passenger_count > 0 AND trip_distance > 0
),
green_distinct AS (SELECT DISTINCT * FROM green_filled),
clean AS (
    SELECT VendorId,
           passenger_count AS PassengerCount,
           trip_distance AS TripDistance,
           lpep_pickup_datetime AS PickupTime,
           lpep_dropoff_datetime AS DropTime,
           PULocationID AS PickupLocationId,
           DOLocationID AS DropLocationId,
           RatecodeID,
           total_amount AS TotalAmount,
           payment_type AS PaymentType,
           CAST(year(timezone('UTC', lpep_pickup_datetime)) AS INTEGER) AS TripYear,
           CAST(month(timezone('UTC', lpep_pickup_datetime)) AS INTEGER) AS TripMonth,
           CAST(day(timezone('UTC', lpep_pickup_datetime)) AS INTEGER) AS TripDay,
           round((floor(epoch(lpep_dropoff_datetime)) - floor(epoch(lpep_pickup_datetime))) / 60.0)
               AS TripTimeInMinutes,
           CASE WHEN RatecodeID = 6 THEN 'SharedTrip' ELSE 'SoloTrip' END AS TripType
    FROM green_distinct
    WHERE lpep_pickup_datetime >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
      AND lpep_dropoff_datetime < TIMESTAMPTZ '2025-02-01 00:00:00+00'
)
"""

# Silver yellow trips (drop rules applied) and silver zones.
SILVER_CTE = """
silver AS (
    SELECT RideId, VendorId, PickupTime, DropTime, PickupLocationId, DropLocationId,
           TripDistance, TotalAmount, CabNumber,
           CAST(year(timezone('UTC', PickupTime)) AS INTEGER) AS PickupYear,
           CAST(month(timezone('UTC', PickupTime)) AS INTEGER) AS PickupMonth,
           CAST(day(timezone('UTC', PickupTime)) AS INTEGER) AS PickupDay
    FROM yellow_trips
    WHERE TotalAmount IS NOT NULL AND TotalAmount > 0 AND TripDistance > 0
),
zones_silver AS (
    SELECT * FROM taxi_zones WHERE LocationID IS NOT NULL AND LocationID > 0
)
"""

GREEN_TRIPS_JOB_SQL = f"WITH {CLEAN_GREEN_CTE} SELECT * FROM clean"

DAILY_REVENUE_SQL = f"""
WITH {CLEAN_GREEN_CTE}
SELECT TripDay, SUM(TotalAmount) AS total FROM clean GROUP BY TripDay ORDER BY TripDay DESC
"""

CLEANING_ROW_COUNTS_SQL = """
WITH positive AS (SELECT * FROM green_trips WHERE passenger_count > 0 AND trip_distance > 0),
filled AS (
    SELECT * REPLACE (COALESCE(RatecodeID, 1) AS RatecodeID, COALESCE(payment_type, 5) AS payment_type)
    FROM positive
),
dedup AS (SELECT DISTINCT * FROM filled),
period AS (
    SELECT * FROM dedup
    WHERE lpep_pickup_datetime >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
      AND lpep_dropoff_datetime < TIMESTAMPTZ '2025-02-01 00:00:00+00'
)
SELECT 1 AS step_no, 'raw' AS step, (SELECT COUNT(*) FROM green_trips) AS rows_after
UNION ALL SELECT 2, 'positive_values', (SELECT COUNT(*) FROM positive)
UNION ALL SELECT 3, 'drop_all_null', (SELECT COUNT(*) FROM positive)
UNION ALL SELECT 4, 'fill_defaults', (SELECT COUNT(*) FROM filled)
UNION ALL SELECT 5, 'deduplicate', (SELECT COUNT(*) FROM dedup)
UNION ALL SELECT 6, 'period', (SELECT COUNT(*) FROM period)
"""

TRIP_COLUMN_PROFILE_SQL = """
SELECT 'count' AS summary, CAST(COUNT(passenger_count) AS DOUBLE) AS passenger_count,
       CAST(COUNT(trip_distance) AS DOUBLE) AS trip_distance FROM green_trips
UNION ALL SELECT 'mean', AVG(passenger_count), AVG(trip_distance) FROM green_trips
UNION ALL SELECT 'stddev', STDDEV_SAMP(passenger_count), STDDEV_SAMP(trip_distance) FROM green_trips
UNION ALL SELECT 'min', CAST(MIN(passenger_count) AS DOUBLE), MIN(trip_distance) FROM green_trips
UNION ALL SELECT 'max', CAST(MAX(passenger_count) AS DOUBLE), MAX(trip_distance) FROM green_trips
"""

TRIPS_WITH_PICKUP_ZONE_SQL = f"""
WITH {CLEAN_GREEN_CTE}
SELECT c.*, z.LocationID, z.Borough, z.Zone, z.service_zone
FROM clean c JOIN taxi_zones z ON c.PickupLocationId = z.LocationID
"""

ROUTE_AVERAGE_AMOUNT_SQL = f"""
WITH {CLEAN_GREEN_CTE}
SELECT p.Zone AS PickupZone, d.Zone AS DropZone, COUNT(*) AS trips, AVG(c.TotalAmount) AS avg_amount
FROM clean c
JOIN taxi_zones p ON c.PickupLocationId = p.LocationID
JOIN taxi_zones d ON c.DropLocationId = d.LocationID
GROUP BY p.Zone, d.Zone
"""

PAYMENT_TYPE_MIX_SQL = f"""
WITH {CLEAN_GREEN_CTE},
per_code AS (SELECT PaymentType AS payment_type, COUNT(*) AS trips, SUM(TotalAmount) AS revenue
             FROM clean GROUP BY PaymentType)
SELECT p.payment_type, t.PaymentType AS label, p.trips, p.revenue,
       p.trips / (SELECT COUNT(*) FROM clean) AS share
FROM per_code p LEFT JOIN payment_types t ON p.payment_type = t.PaymentTypeID
"""

SHARED_TRIP_SHARE_BY_DAY_SQL = f"""
WITH {CLEAN_GREEN_CTE}
SELECT TripYear, TripMonth, TripDay,
       COUNT(*) FILTER (WHERE TripType = 'SharedTrip') AS shared,
       COUNT(*) FILTER (WHERE TripType = 'SoloTrip') AS solo,
       COUNT(*) FILTER (WHERE TripType = 'SharedTrip') / COUNT(*) AS shared_share
FROM clean GROUP BY TripYear, TripMonth, TripDay
"""

TRIP_MINUTES_HISTOGRAM_SQL = f"""
WITH {CLEAN_GREEN_CTE}
SELECT TripTimeInMinutes, COUNT(*) AS trips FROM clean GROUP BY TripTimeInMinutes
"""

FLEET_DAILY_SUMMARY_SQL = f"""
WITH {CLEAN_GREEN_CTE}, {SILVER_CTE},
both_fleets AS (
    SELECT 'green' AS fleet, CAST(timezone('UTC', PickupTime) AS DATE) AS trip_date, TotalAmount, TripDistance
    FROM clean
    UNION ALL
    SELECT 'yellow', CAST(timezone('UTC', PickupTime) AS DATE), TotalAmount, TripDistance FROM silver
)
SELECT fleet, trip_date, COUNT(*) AS rides, SUM(TotalAmount) AS revenue, SUM(TripDistance) AS distance
FROM both_fleets GROUP BY fleet, trip_date
"""

LATE_TRIP_REPORT_SQL = """
WITH trips AS (
    SELECT 'green' AS fleet, lpep_pickup_datetime AS pickup, lpep_dropoff_datetime AS dropoff
    FROM green_trips WHERE lpep_pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'yellow', PickupTime, DropTime FROM yellow_trips
)
SELECT fleet,
       CAST(year(timezone('UTC', pickup)) AS INTEGER) AS pickup_year,
       CAST(month(timezone('UTC', pickup)) AS INTEGER) AS pickup_month,
       COUNT(*) AS outside,
       COUNT(*) FILTER (WHERE dropoff >= TIMESTAMPTZ '2025-02-01 00:00:00+00') AS ends_after
FROM trips
WHERE pickup < TIMESTAMPTZ '2025-01-01 00:00:00+00' OR dropoff >= TIMESTAMPTZ '2025-02-01 00:00:00+00'
GROUP BY ALL
"""

REDELIVERED_RIDES_SQL = """
WITH versions AS (SELECT *, COUNT(*) AS n FROM yellow_trips GROUP BY ALL)
SELECT RideId, SUM(n) AS copies, COUNT(*) = 1 AS identical
FROM versions GROUP BY RideId HAVING SUM(n) > 1
"""

UNMATCHED_ZONE_IDS_SQL = f"""
WITH {SILVER_CTE},
uses AS (
    SELECT 'yellow' AS fleet, 'pickup' AS role, PickupLocationId AS location_id FROM yellow_trips
    UNION ALL SELECT 'yellow', 'drop', DropLocationId FROM yellow_trips
    UNION ALL SELECT 'green', 'pickup', PULocationID FROM green_trips
    UNION ALL SELECT 'green', 'drop', DOLocationID FROM green_trips
)
SELECT fleet, role, location_id, COUNT(*) AS trips
FROM uses
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT LocationID FROM zones_silver)
GROUP BY fleet, role, location_id
"""

GOLD_BY_LOCATION_SQL = f"""
WITH {SILVER_CTE}
SELECT PickupLocationId, DropLocationId, COUNT(RideId) AS TotalRides,
       SUM(TripDistance) AS TotalDistance, SUM(TotalAmount) AS TotalAmount
FROM silver GROUP BY PickupLocationId, DropLocationId
"""

GOLD_BY_ZONE_SQL = f"""
WITH {SILVER_CTE}
SELECT z.Zone, z.Borough, COUNT(s.RideId) AS TotalRides,
       SUM(s.TripDistance) AS TotalDistance, SUM(s.TotalAmount) AS TotalAmount
FROM silver s JOIN zones_silver z ON s.PickupLocationId = z.LocationID
GROUP BY z.Zone, z.Borough
"""

TOP_ROUTES_BY_REVENUE_SQL = f"""
WITH gold AS ({GOLD_BY_LOCATION_SQL})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY TotalAmount DESC, PickupLocationId, DropLocationId) AS INTEGER) AS rank,
       PickupLocationId, DropLocationId, TotalRides, TotalAmount
FROM gold
ORDER BY TotalAmount DESC, PickupLocationId, DropLocationId
LIMIT 10
"""

CAB_DAILY_ACTIVITY_SQL = f"""
WITH {SILVER_CTE},
rides AS (
    SELECT DISTINCT RideId, upper(trim(CabNumber)) AS cab,
           CAST(timezone('UTC', PickupTime) AS DATE) AS trip_date, TotalAmount
    FROM silver
)
SELECT cab, trip_date, COUNT(*) AS rides, SUM(TotalAmount) AS revenue FROM rides GROUP BY cab, trip_date
"""

EXPECT_DROP_COUNTS_SQL = """
SELECT 'Valid_TotalAmount' AS rule, 'drop' AS action,
       COUNT(*) FILTER (WHERE NOT COALESCE(TotalAmount IS NOT NULL AND TotalAmount > 0, FALSE)) AS violations,
       COUNT(*) FILTER (WHERE COALESCE(TotalAmount IS NOT NULL AND TotalAmount > 0, FALSE)) AS passed
FROM yellow_trips
UNION ALL
SELECT 'Valid_TripDistance', 'drop',
       COUNT(*) FILTER (WHERE NOT COALESCE(TripDistance > 0, FALSE)),
       COUNT(*) FILTER (WHERE COALESCE(TripDistance > 0, FALSE))
FROM yellow_trips
UNION ALL
SELECT 'Valid_RideId', 'fail',
       COUNT(*) FILTER (WHERE NOT COALESCE(RideId IS NOT NULL AND RideId > 0, FALSE)),
       COUNT(*) FILTER (WHERE COALESCE(RideId IS NOT NULL AND RideId > 0, FALSE))
FROM yellow_trips
"""

ZONES_BRONZE_SQL = "SELECT * FROM taxi_zones"

ZONES_SILVER_SQL = "SELECT * FROM taxi_zones WHERE LocationID IS NOT NULL AND LocationID > 0"

PAYMENT_TYPES_SCAN_SQL = "SELECT * FROM payment_types"

PARQUET_SCAN_SQL = "SELECT * FROM yellow_trips"

SQL_OVER_VIEW_SQL = f"""
WITH {CLEAN_GREEN_CTE}
SELECT PassengerCount, PickupTime FROM clean WHERE PickupLocationId = 1
"""

PARTITIONED_WRITE_SQL = "SELECT * FROM green_trips WHERE VendorId = 2"

VERSIONED_OVERWRITE_SQL = "SELECT * FROM green_trips"

APPEND_ROWS_SQL = "SELECT * FROM green_trips UNION ALL SELECT * FROM green_trip_changes"

DELETE_WHERE_SQL = "SELECT * FROM green_trips WHERE NOT COALESCE(trip_distance <= 0, FALSE)"

# The literal trip of the insert, as a row of the 19 green columns.
INSERTED_TRIP_CTE = """
inserted AS (
    SELECT 4 AS VendorId, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS lpep_pickup_datetime,
           TIMESTAMPTZ '2025-01-01 00:15:34+00' AS lpep_dropoff_datetime, 'N' AS store_and_fwd_flag,
           1 AS RatecodeID, 145 AS PULocationID, 148 AS DOLocationID, 1 AS passenger_count,
           2.9 AS trip_distance, 100.0 AS fare_amount, 15.3 AS extra, 13.0 AS mta_tax, 0.5 AS tip_amount,
           0.5 AS tolls_amount, 1.0 AS ehail_fee, 0.0 AS improvement_surcharge, 140.0 AS total_amount,
           1 AS payment_type, 1 AS trip_type
)
"""

INSERT_VALUES_SQL = f"""
WITH {INSERTED_TRIP_CTE}
SELECT * FROM green_trips UNION ALL SELECT * FROM inserted
"""

UPDATE_WHERE_SQL = f"""
WITH {INSERTED_TRIP_CTE},
state AS (SELECT * FROM green_trips UNION ALL SELECT * FROM inserted)
SELECT * REPLACE (CASE WHEN VendorId = 4 THEN 2 ELSE RatecodeID END AS RatecodeID) FROM state
"""

MERGE_UPSERT_SQL = """
WITH matched AS (
    SELECT t.* REPLACE (s.store_and_fwd_flag AS store_and_fwd_flag)
    FROM green_trips t JOIN green_trip_changes s
      ON t.VendorId = s.VendorId AND t.lpep_pickup_datetime = s.lpep_pickup_datetime
     AND t.PULocationID = s.PULocationID AND t.DOLocationID = s.DOLocationID
),
untouched AS (
    SELECT t.* FROM green_trips t
    WHERE NOT EXISTS (
        SELECT 1 FROM green_trip_changes s
        WHERE t.VendorId = s.VendorId AND t.lpep_pickup_datetime = s.lpep_pickup_datetime
          AND t.PULocationID = s.PULocationID AND t.DOLocationID = s.DOLocationID)
),
new_rows AS (
    SELECT s.* FROM green_trip_changes s
    WHERE NOT EXISTS (
        SELECT 1 FROM green_trips t
        WHERE t.VendorId = s.VendorId AND t.lpep_pickup_datetime = s.lpep_pickup_datetime
          AND t.PULocationID = s.PULocationID AND t.DOLocationID = s.DOLocationID)
)
SELECT * FROM untouched UNION ALL SELECT * FROM matched UNION ALL SELECT * FROM new_rows
"""

RAW_PREVIEW_SQL = "SELECT file_name, line_no, line FROM green_csv_lines WHERE line_no <= 5"

FILE_INVENTORY_SQL = """
SELECT file_name, COUNT(*) AS lines, SUM(octet_length(encode(line)) + 1) AS bytes
FROM green_csv_lines GROUP BY file_name
"""

HOURLY_DEMAND_BY_BOROUGH_SQL = f"""
WITH {CLEAN_GREEN_CTE}, {SILVER_CTE},
trips AS (
    SELECT 'green' AS fleet, PickupLocationId, CAST(hour(timezone('UTC', PickupTime)) AS INTEGER) AS pickup_hour,
           TotalAmount FROM clean
    UNION ALL
    SELECT 'yellow', PickupLocationId, CAST(hour(timezone('UTC', PickupTime)) AS INTEGER), TotalAmount FROM silver
)
SELECT t.fleet, z.Borough, t.pickup_hour, COUNT(*) AS rides, SUM(t.TotalAmount) AS revenue
FROM trips t JOIN zones_silver z ON t.PickupLocationId = z.LocationID
GROUP BY t.fleet, z.Borough, t.pickup_hour
"""

TRIP_SPEED_BY_BOROUGH_SQL = f"""
WITH {SILVER_CTE},
timed AS (
    SELECT PickupLocationId, TripDistance,
           (floor(epoch(DropTime)) - floor(epoch(PickupTime))) / 3600.0 AS hours
    FROM silver WHERE floor(epoch(DropTime)) - floor(epoch(PickupTime)) > 0
)
SELECT z.Borough, COUNT(*) AS trips, SUM(t.TripDistance) AS total_miles, SUM(t.hours) AS total_hours,
       SUM(t.TripDistance) / SUM(t.hours) AS avg_mph
FROM timed t JOIN zones_silver z ON t.PickupLocationId = z.LocationID
GROUP BY z.Borough
"""

TRIP_FACTS_SQL = f"""
WITH {CLEAN_GREEN_CTE}, {SILVER_CTE},
trips AS (
    SELECT 'green' AS Fleet, CAST(NULL AS BIGINT) AS RideId, VendorId, PickupTime, DropTime, PickupLocationId,
           DropLocationId, TripDistance, TotalAmount FROM clean
    UNION ALL
    SELECT 'yellow', RideId, VendorId, PickupTime, DropTime, PickupLocationId, DropLocationId, TripDistance,
           TotalAmount FROM silver
)
SELECT Fleet, RideId, VendorId, PickupTime, DropTime, PickupLocationId, p.Borough AS PickupBorough,
       p.Zone AS PickupZone, DropLocationId, d.Borough AS DropBorough, d.Zone AS DropZone, TripDistance, TotalAmount,
       round((floor(epoch(DropTime)) - floor(epoch(PickupTime))) / 60.0) AS TripTimeInMinutes
FROM trips LEFT JOIN zones_silver p ON PickupLocationId = p.LocationID
           LEFT JOIN zones_silver d ON DropLocationId = d.LocationID
"""
