SELECT * FROM fct_inventory_history WHERE is_current AND stock_level < 10
