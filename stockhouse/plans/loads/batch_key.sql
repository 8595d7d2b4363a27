-- uses: feed_delivery_ledger
SELECT modified_at, run_key FROM feed_delivery_ledger WHERE feed = 'product'
