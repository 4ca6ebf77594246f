WITH
-- include: clean_docs
SELECT DISTINCT "partition", "offset", parsed, ts, timezone('Asia/Calcutta', ts::TIMESTAMPTZ) AS local_time,
       water_temperature, turbidity, battery_life, beach, measurement_id, raw_data
FROM clean_decoded
