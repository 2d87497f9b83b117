-- Every NAV page each request range needs, from the page count of its latest first page.
WITH f AS (
  SELECT code, start_date, end_date, body FROM vendor_payloads
  WHERE dataset = 'nav' AND page = 1 AND status = 200
  QUALIFY row_number() OVER (PARTITION BY code, start_date, end_date ORDER BY ingest_seq DESC) = 1),
n AS (SELECT code, start_date, end_date,
        CASE WHEN regexp_matches(body, 'pages:[0-9]+') THEN regexp_extract(body, 'pages:([0-9]+)', 1)::INTEGER ELSE 1 END AS n
      FROM f)
SELECT code, start_date, end_date, CAST(unnest(range(1, n + 1)) AS INTEGER) AS page FROM n WHERE n >= 1
