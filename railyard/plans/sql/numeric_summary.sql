-- Count, mean, sample deviation, extremes and interpolated quartiles of numeric columns.
SELECT 'wagons' AS table_name, 'capacity_tons' AS column_name, count(capacity_tons)::BIGINT AS count, avg(capacity_tons::DOUBLE) AS mean, CASE WHEN count(capacity_tons) >= 2 THEN stddev_samp(capacity_tons::DOUBLE) END AS std, min(capacity_tons::DOUBLE) AS min, quantile_cont(capacity_tons::DOUBLE, 0.25) AS p25, quantile_cont(capacity_tons::DOUBLE, 0.5) AS p50, quantile_cont(capacity_tons::DOUBLE, 0.75) AS p75, max(capacity_tons::DOUBLE) AS max FROM wagons
UNION ALL
SELECT 'wagons' AS table_name, 'wagon_age_years' AS column_name, count(wagon_age_years)::BIGINT AS count, avg(wagon_age_years::DOUBLE) AS mean, CASE WHEN count(wagon_age_years) >= 2 THEN stddev_samp(wagon_age_years::DOUBLE) END AS std, min(wagon_age_years::DOUBLE) AS min, quantile_cont(wagon_age_years::DOUBLE, 0.25) AS p25, quantile_cont(wagon_age_years::DOUBLE, 0.5) AS p50, quantile_cont(wagon_age_years::DOUBLE, 0.75) AS p75, max(wagon_age_years::DOUBLE) AS max FROM wagons
UNION ALL
SELECT 'routes' AS table_name, 'distance_km' AS column_name, count(distance_km)::BIGINT AS count, avg(distance_km::DOUBLE) AS mean, CASE WHEN count(distance_km) >= 2 THEN stddev_samp(distance_km::DOUBLE) END AS std, min(distance_km::DOUBLE) AS min, quantile_cont(distance_km::DOUBLE, 0.25) AS p25, quantile_cont(distance_km::DOUBLE, 0.5) AS p50, quantile_cont(distance_km::DOUBLE, 0.75) AS p75, max(distance_km::DOUBLE) AS max FROM routes
UNION ALL
SELECT 'trips' AS table_name, 'trip_id' AS column_name, count(trip_id)::BIGINT AS count, avg(trip_id::DOUBLE) AS mean, CASE WHEN count(trip_id) >= 2 THEN stddev_samp(trip_id::DOUBLE) END AS std, min(trip_id::DOUBLE) AS min, quantile_cont(trip_id::DOUBLE, 0.25) AS p25, quantile_cont(trip_id::DOUBLE, 0.5) AS p50, quantile_cont(trip_id::DOUBLE, 0.75) AS p75, max(trip_id::DOUBLE) AS max FROM trips
UNION ALL
SELECT 'trips' AS table_name, 'planned_duration_hrs' AS column_name, count(planned_duration_hrs)::BIGINT AS count, avg(planned_duration_hrs::DOUBLE) AS mean, CASE WHEN count(planned_duration_hrs) >= 2 THEN stddev_samp(planned_duration_hrs::DOUBLE) END AS std, min(planned_duration_hrs::DOUBLE) AS min, quantile_cont(planned_duration_hrs::DOUBLE, 0.25) AS p25, quantile_cont(planned_duration_hrs::DOUBLE, 0.5) AS p50, quantile_cont(planned_duration_hrs::DOUBLE, 0.75) AS p75, max(planned_duration_hrs::DOUBLE) AS max FROM trips
UNION ALL
SELECT 'trips' AS table_name, 'actual_duration_hrs' AS column_name, count(actual_duration_hrs)::BIGINT AS count, avg(actual_duration_hrs::DOUBLE) AS mean, CASE WHEN count(actual_duration_hrs) >= 2 THEN stddev_samp(actual_duration_hrs::DOUBLE) END AS std, min(actual_duration_hrs::DOUBLE) AS min, quantile_cont(actual_duration_hrs::DOUBLE, 0.25) AS p25, quantile_cont(actual_duration_hrs::DOUBLE, 0.5) AS p50, quantile_cont(actual_duration_hrs::DOUBLE, 0.75) AS p75, max(actual_duration_hrs::DOUBLE) AS max FROM trips
UNION ALL
SELECT 'cargo' AS table_name, 'consignment_id' AS column_name, count(consignment_id)::BIGINT AS count, avg(consignment_id::DOUBLE) AS mean, CASE WHEN count(consignment_id) >= 2 THEN stddev_samp(consignment_id::DOUBLE) END AS std, min(consignment_id::DOUBLE) AS min, quantile_cont(consignment_id::DOUBLE, 0.25) AS p25, quantile_cont(consignment_id::DOUBLE, 0.5) AS p50, quantile_cont(consignment_id::DOUBLE, 0.75) AS p75, max(consignment_id::DOUBLE) AS max FROM cargo
UNION ALL
SELECT 'cargo' AS table_name, 'trip_id' AS column_name, count(trip_id)::BIGINT AS count, avg(trip_id::DOUBLE) AS mean, CASE WHEN count(trip_id) >= 2 THEN stddev_samp(trip_id::DOUBLE) END AS std, min(trip_id::DOUBLE) AS min, quantile_cont(trip_id::DOUBLE, 0.25) AS p25, quantile_cont(trip_id::DOUBLE, 0.5) AS p50, quantile_cont(trip_id::DOUBLE, 0.75) AS p75, max(trip_id::DOUBLE) AS max FROM cargo
UNION ALL
SELECT 'cargo' AS table_name, 'weight_tons' AS column_name, count(weight_tons)::BIGINT AS count, avg(weight_tons::DOUBLE) AS mean, CASE WHEN count(weight_tons) >= 2 THEN stddev_samp(weight_tons::DOUBLE) END AS std, min(weight_tons::DOUBLE) AS min, quantile_cont(weight_tons::DOUBLE, 0.25) AS p25, quantile_cont(weight_tons::DOUBLE, 0.5) AS p50, quantile_cont(weight_tons::DOUBLE, 0.75) AS p75, max(weight_tons::DOUBLE) AS max FROM cargo
UNION ALL
SELECT 'maintenance' AS table_name, 'downtime_days' AS column_name, count(downtime_days)::BIGINT AS count, avg(downtime_days::DOUBLE) AS mean, CASE WHEN count(downtime_days) >= 2 THEN stddev_samp(downtime_days::DOUBLE) END AS std, min(downtime_days::DOUBLE) AS min, quantile_cont(downtime_days::DOUBLE, 0.25) AS p25, quantile_cont(downtime_days::DOUBLE, 0.5) AS p50, quantile_cont(downtime_days::DOUBLE, 0.75) AS p75, max(downtime_days::DOUBLE) AS max FROM maintenance
