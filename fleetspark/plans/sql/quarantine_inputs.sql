-- Every reading and request checked against its input schema, with reasons in column order.
WITH b AS (
  SELECT 'battery_readings' AS source, reading_id AS record_id,
         list_filter([
           CASE WHEN cycle_number IS NULL THEN 'cycle_number:missing' END,
           CASE WHEN cycle_number < 1 THEN 'cycle_number:out_of_bounds' END,
           CASE WHEN voltage_v IS NULL OR (CAST(voltage_v AS VARCHAR) LIKE '%nan') THEN 'voltage_v:missing' END,
           CASE WHEN voltage_v < 0 THEN 'voltage_v:out_of_bounds' END,
           CASE WHEN temperature_c IS NULL OR (CAST(temperature_c AS VARCHAR) LIKE '%nan') THEN 'temperature_c:missing' END,
           CASE WHEN capacity_ah IS NULL OR (CAST(capacity_ah AS VARCHAR) LIKE '%nan') THEN 'capacity_ah:missing' END,
           CASE WHEN capacity_ah < 0 THEN 'capacity_ah:out_of_bounds' END,
           CASE WHEN NOT (CAST(cycle_normalized AS VARCHAR) LIKE '%nan') AND (cycle_normalized < 0 OR cycle_normalized > 1) THEN 'cycle_normalized:out_of_bounds' END,
           CASE WHEN NOT (CAST(state_of_health AS VARCHAR) LIKE '%nan') AND (state_of_health < 0 OR state_of_health > 1) THEN 'state_of_health:out_of_bounds' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM battery_readings
), v AS (
  SELECT 'vehicle_requests' AS source, request_id AS record_id,
         list_filter([
           CASE WHEN vehicle_age_years IS NULL OR (CAST(vehicle_age_years AS VARCHAR) LIKE '%nan') THEN 'vehicle_age_years:missing' END,
           CASE WHEN vehicle_age_years < 0 THEN 'vehicle_age_years:out_of_bounds' END,
           CASE WHEN usage_hours IS NULL OR (CAST(usage_hours AS VARCHAR) LIKE '%nan') THEN 'usage_hours:missing' END,
           CASE WHEN usage_hours < 0 THEN 'usage_hours:out_of_bounds' END,
           CASE WHEN fuel_consumption IS NULL OR (CAST(fuel_consumption AS VARCHAR) LIKE '%nan') THEN 'fuel_consumption:missing' END,
           CASE WHEN fuel_consumption < 0 THEN 'fuel_consumption:out_of_bounds' END,
           CASE WHEN health_score IS NULL OR (CAST(health_score AS VARCHAR) LIKE '%nan') THEN 'health_score:missing' END,
           CASE WHEN health_score < 0 OR health_score > 100 THEN 'health_score:out_of_bounds' END,
           CASE WHEN load_capacity < 0 THEN 'load_capacity:out_of_bounds' END,
           CASE WHEN actual_load < 0 THEN 'actual_load:out_of_bounds' END,
           CASE WHEN load_utilization_pct < 0 OR load_utilization_pct > 100 THEN 'load_utilization_pct:out_of_bounds' END,
           CASE WHEN fuel_per_hour < 0 THEN 'fuel_per_hour:out_of_bounds' END,
           CASE WHEN maintenance_cost < 0 THEN 'maintenance_cost:out_of_bounds' END,
           CASE WHEN days_since_last_maintenance < 0 THEN 'days_since_last_maintenance:out_of_bounds' END,
           CASE WHEN failure_history < 0 THEN 'failure_history:out_of_bounds' END,
           CASE WHEN anomalies_detected < 0 THEN 'anomalies_detected:out_of_bounds' END,
           CASE WHEN diagnostic_trouble_code_count < 0 THEN 'diagnostic_trouble_code_count:out_of_bounds' END,
           CASE WHEN predictive_score < 0 OR predictive_score > 1 THEN 'predictive_score:out_of_bounds' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM vehicle_requests
)
SELECT source, record_id, len(reasons) = 0 AS accepted, reasons FROM b
UNION ALL
SELECT source, record_id, len(reasons) = 0 AS accepted, reasons FROM v
