-- Per run: pipelines, successes, failures, records and elapsed time.
SELECT run_id, max(run_date) AS run_date, count(*) AS pipelines,
  count(*) FILTER (WHERE success) AS succeeded, count(*) FILTER (WHERE NOT success) AS failed,
  sum(record_count)::BIGINT AS total_records, sum(skip_count)::BIGINT AS total_skipped,
  sum(drop_count)::BIGINT AS total_dropped, sum(elapsed_seconds) AS elapsed_seconds
FROM run_log GROUP BY run_id
