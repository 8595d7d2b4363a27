-- uses: checked_cells
SELECT record_id, modified_at, cell['product_id'] AS product_id, cell['warehouse_id'] AS warehouse_id,
       cell['warehouse_name'] AS warehouse_name, cell['stock_level']::BIGINT AS stock_level,
       cell['last_stock_check']::TIMESTAMP AS last_stock_check, cell['update_at']::TIMESTAMP AS update_at, problem
FROM checked_cells WHERE feed = 'inventory'
