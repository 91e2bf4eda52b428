-- Books-mart store sales, whole-row repeats counted once.
SELECT DISTINCT store_id, ord_num, title_id, ord_date, qty FROM book_sales
