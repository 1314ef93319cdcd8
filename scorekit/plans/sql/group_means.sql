-- Mean amount and its standard error per product and channel.
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
)
SELECT product, channel, CAST(count(*) AS BIGINT) AS n, avg(amount) AS mean_amount,
       CASE WHEN count(*) >= 2 THEN stddev_samp(amount) / sqrt(count(*)) END AS se
FROM apps GROUP BY product, channel
