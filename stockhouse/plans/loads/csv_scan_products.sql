-- uses: checked_cells
SELECT record_id, modified_at, cell['product_id'] AS product_id, cell['product_name'] AS product_name,
       cell['category'] AS category, cell['brand'] AS brand, cell['base_price']::DOUBLE AS base_price,
       cell['update_at']::TIMESTAMP AS update_at, problem
FROM checked_cells WHERE feed = 'product'
