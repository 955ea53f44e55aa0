SELECT 'parquet' AS file_format, id, email_address, end_date, pay_rate, notes, extracted_at FROM app_user
UNION ALL
SELECT 'csv', id, nullif(email_address, ''), end_date, pay_rate, nullif(notes, ''), extracted_at FROM app_user
