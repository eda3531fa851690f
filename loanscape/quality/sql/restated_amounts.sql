WITH amounts AS (
    SELECT row_id, fetch_id, end_of_period, loan_number, column_name, new_amount
    FROM (SELECT usable.*, api_rows.fetch_id FROM {{usable_api_rows}} AS usable JOIN api_rows USING (row_id))
    UNPIVOT INCLUDE NULLS (new_amount FOR column_name IN (
        original_principal_amount, cancelled_amount, undisbursed_amount, disbursed_amount,
        repaid_to_bank, due_to_bank, exchange_adjustment, borrowers_obligation,
        sold_third_party, repaid_third_party, due_third_party, loans_held))
)
SELECT row_id, fetch_id, end_of_period, loan_number, column_name,
    first_value(new_amount) OVER arrival AS first_amount,
    lag(new_amount) OVER arrival AS old_amount,
    new_amount
FROM amounts
WINDOW arrival AS (PARTITION BY end_of_period, loan_number, column_name ORDER BY fetch_id, row_id)
QUALIFY row_number() OVER arrival > 1 AND old_amount IS DISTINCT FROM new_amount
