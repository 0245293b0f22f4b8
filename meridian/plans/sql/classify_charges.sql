WITH c AS (SELECT charge_id, lower(trim(product_name)) AS n, CAST(mrr * 12 AS DECIMAL(18,2)) AS arr FROM charges)
SELECT charge_id,
  CASE WHEN contains(n, 'cloud') THEN 'SaaS' WHEN contains(n, 'server') THEN 'Self-Managed'
       WHEN contains(n, 'dedicated') THEN 'Dedicated' ELSE 'Others' END AS delivery,
  CASE WHEN contains(n, 'enterprise') THEN 'Enterprise' WHEN contains(n, 'team') THEN 'Team'
       WHEN contains(n, 'starter') THEN 'Starter' WHEN n = 'trueup' THEN 'Trueup' ELSE 'Add-on' END AS product_tier,
  arr,
  CASE WHEN arr IS NULL THEN NULL WHEN arr < 0 THEN '[00] < 0' WHEN arr <= 250 THEN '[01] 0-250'
       WHEN arr <= 500 THEN '[02] 250-500' WHEN arr <= 1000 THEN '[03] 500-1K' WHEN arr <= 2500 THEN '[04] 1K-2.5K'
       WHEN arr <= 5000 THEN '[05] 2.5K-5K' WHEN arr <= 10000 THEN '[06] 5K-10K' WHEN arr <= 25000 THEN '[07] 10K-25K'
       WHEN arr <= 50000 THEN '[08] 25K-50K' WHEN arr <= 100000 THEN '[09] 50K-100K'
       WHEN arr <= 500000 THEN '[10] 100K-500K' WHEN arr <= 1000000 THEN '[11] 500K-1M' ELSE '[12] 1M+' END AS arr_band
FROM c
