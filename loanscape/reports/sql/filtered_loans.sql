SELECT loan_number, country_code, country, region, borrower, project_id, loan_type, loan_status, board_approval_date
FROM {{latest loans}} NATURAL JOIN loan_dates NATURAL JOIN countries
WHERE year(board_approval_date) BETWEEN 2004 AND 2024
    AND lower(region) = 'latin america and caribbean'
    AND lower(country) = 'ecuador'
    AND lower(loan_status) IN ('signed', 'effective', 'repaying')
    AND lower(loan_type) IN ('fsl', 'scl')
