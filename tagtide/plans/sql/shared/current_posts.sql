-- needs: deliveries
SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_at DESC) = 1
