-- uses: search_text
WITH offered AS (
    SELECT pk_id, TIMESTAMP '2024-01-01' AS last_updated FROM dim_products_history
    WHERE start_date <= '2024-01-01' AND coalesce(end_date > '2024-01-01', true)
    UNION ALL
    SELECT pk_id, TIMESTAMP '2024-02-01' FROM dim_products_history WHERE is_current
), synced AS (
    SELECT product_id, t.search_text, last_updated FROM offered JOIN search_text t USING (pk_id)
    QUALIFY count(*) OVER (PARTITION BY product_id, last_updated) = 1
)
SELECT * FROM synced QUALIFY last_updated = max(last_updated) OVER (PARTITION BY product_id)
