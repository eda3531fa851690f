-- The text rows of $1 that have no problem, as row_id and the typed staging columns.
SELECT
    row_id,
    try_cast(left(end_of_period, 10) AS DATE) AS end_of_period,
    loan_number, region, country_code, country, borrower, guarantor_country_code, guarantor,
    loan_type, loan_status,
    try_cast(try_cast(interest_rate AS DECIMAL(12, 4)) * 0.01 AS DECIMAL(7, 6)) AS interest_rate,
    currency_of_commitment, project_id, project_name,
    try_cast(COLUMNS('_amount$|_bank$|_adjustment$|_obligation$|_party$|_held$') AS DECIMAL(12, 2)),
    try_cast(left(COLUMNS('_date'), 10) AS DATE)
FROM {{repaired_text $1}} ANTI JOIN {{value_problems $1}} USING (row_id)
