WITH
-- include: sensor_feeds
-- include: sensor_lines
,
-- include: alerts
SELECT r."partition", r."offset", r.beach, r.broker_time AS arrived_at, a."partition" AS alert_partition, a."offset" AS alert_offset,
       (epoch_us(r.broker_time) - epoch_us(a.opened_at)) / 1e6 AS open_s
FROM readings r JOIN alerts a ON a.beach = r.beach AND r.broker_time >= a.opened_at AND (a.closed_at IS NULL OR r.broker_time < a.closed_at)
WHERE r.layout = 'A' AND r.beach_status = 'ok'
