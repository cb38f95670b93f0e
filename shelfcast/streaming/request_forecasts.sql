-- uses: linear_forecast, scoring_rows
SELECT request_id, shop_id, item_id, has_history, prediction
FROM linear_forecast JOIN scoring_rows USING (request_id, shop_id, item_id)
