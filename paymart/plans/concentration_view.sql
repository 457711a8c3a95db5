-- Share, rank and running share of every region in a month's payments, as payer and as receiver.
-- The fact is read once: it is summed by month and both regions before anything is joined.
WITH flows AS (
  SELECT period_id, payer_region_id, receiver_region_id, SUM(amount) AS amount, SUM(txn_count) AS txn_count
  FROM {fact_payments}
  GROUP BY period_id, payer_region_id, receiver_region_id
),
sides AS (
  SELECT period_id, EXPLODE(ARRAY(payer_region_id, receiver_region_id)) AS region_id, amount, txn_count FROM flows
),
totals AS (
  SELECT period, role, region, SUM(amount) AS amount, SUM(txn_count) AS txn_count
  FROM sides JOIN {dim_region} USING (region_id) JOIN {dim_period} USING (period_id)
  GROUP BY ALL
)
SELECT
  period, role, region,
  CAST(amount AS DECIMAL(28,2)) AS amount,
  CAST(txn_count AS BIGINT) AS txn_count,
  CAST(SUM(amount) OVER month AS DECIMAL(38,2)) AS national_amount,
  CAST(SUM(txn_count) OVER month AS BIGINT) AS national_txn_count,
  IF(SUM(amount) OVER month = 0, amount * 0D, CAST(amount AS DOUBLE) / SUM(amount) OVER month) AS value_share,
  IF(SUM(txn_count) OVER month = 0, txn_count * 0D, CAST(txn_count AS DOUBLE) / SUM(txn_count) OVER month) AS transaction_share,
  DENSE_RANK() OVER (PARTITION BY period, role ORDER BY amount DESC NULLS LAST) AS value_rank,
  DENSE_RANK() OVER (PARTITION BY period, role ORDER BY txn_count DESC NULLS LAST) AS transaction_rank,
  IF(SUM(amount) OVER month = 0, 0D, CAST(SUM(amount) OVER by_value AS DOUBLE) / SUM(amount) OVER month) AS cumulative_value_share,
  IF(SUM(txn_count) OVER month = 0, 0D, CAST(SUM(txn_count) OVER by_count AS DOUBLE) / SUM(txn_count) OVER month) AS cumulative_transaction_share
FROM totals
WINDOW
  month AS (PARTITION BY period, role),
  by_value AS (PARTITION BY period, role ORDER BY amount DESC NULLS LAST, region NULLS LAST ROWS UNBOUNDED PRECEDING),
  by_count AS (PARTITION BY period, role ORDER BY txn_count DESC NULLS LAST, region NULLS LAST ROWS UNBOUNDED PRECEDING)
