-- Sales lines whose margin disagrees with amount minus cost.
SELECT trans_id, prod_key, trans_dt, sales_amt, sales_cost, sales_mgrn, sales_amt - sales_cost AS expected
FROM store_sales WHERE sales_mgrn <> sales_amt - sales_cost
