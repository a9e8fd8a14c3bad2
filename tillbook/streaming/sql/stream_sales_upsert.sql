SELECT store, dept, date, weekly_sales, isholiday, message_id FROM ${winning_sales}
UNION ALL
SELECT *, NULL FROM ${screened_sales} ANTI JOIN sales_feed USING (store, dept, date)
