-- uses: typed_sales
WITH judged AS (
    SELECT date_trunc('month', delivered_at)::DATE AS delivered,
        CASE WHEN raw.borough IS NOT NULL AND sale_price > 10000 AND gross_square_feet > 0 AND land_square_feet > 0
              AND year_built BETWEEN 1800 AND 2026 THEN length(bin(sale_price)) END AS band
    FROM typed_sales
), compared AS (
    SELECT delivery_month, band, delivered = delivery_month AS own
    FROM (SELECT DISTINCT delivered AS delivery_month FROM judged)
    JOIN judged ON delivered BETWEEN delivery_month - INTERVAL 12 MONTH AND delivery_month
), shares AS (
    SELECT delivery_month,
        count_if(own) / nullif(sum(count_if(own)) OVER (PARTITION BY delivery_month), 0) AS own_share,
        count_if(NOT own) / nullif(sum(count_if(NOT own)) OVER (PARTITION BY delivery_month), 0) AS earlier_share
    FROM compared
    WHERE band IS NOT NULL
    GROUP BY delivery_month, band
)
SELECT delivery_month, count(*) FILTER (own) AS raw_rows,
    avg((band IS NULL)::INTEGER) FILTER (own) AS rejected_share,
    avg((band IS NULL)::INTEGER) FILTER (NOT own) AS usual_rejected_share,
    (SELECT sum(abs(own_share - earlier_share)) / 2 FROM shares WHERE shares.delivery_month = compared.delivery_month)
        AS price_drift
FROM compared
GROUP BY delivery_month
