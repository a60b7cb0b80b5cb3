WITH content AS (
    SELECT source_id, count(*) FILTER (record_no = -1) AS rejected, count(reason) FILTER (record_no >= 0) AS bad,
           count(*) FILTER (reason IS NULL) AS good
    FROM csv_records
    WHERE origin = 'feed'
    GROUP BY source_id
)
SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_day, count(*) AS messages,
       sum(deliveries - 1)::BIGINT AS redeliveries, count(*) FILTER (status != 'ok') AS undecodable,
       coalesce(sum(rejected), 0)::BIGINT AS rejected_payloads, coalesce(sum(bad), 0)::BIGINT AS bad_records,
       coalesce(sum(good), 0)::BIGINT AS articles
FROM decode_messages LEFT JOIN content ON source_id = message_id::VARCHAR
GROUP BY sent_day
