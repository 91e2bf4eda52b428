-- Books-mart stores.
SELECT store_id, store_name, city FROM stores
