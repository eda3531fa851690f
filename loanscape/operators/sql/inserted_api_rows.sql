-- The API rows that loading the fetches in turn adds to the history.
SELECT * FROM {{usable_api_rows}} ANTI JOIN loans USING (end_of_period, loan_number)
QUALIFY row_number() OVER (PARTITION BY end_of_period, loan_number ORDER BY fetch_id, row_id) = 1
