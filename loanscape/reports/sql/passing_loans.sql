-- Each loan of the latest period once for every saved filter set that it passes.
SELECT filter_id, l.*
FROM {{latest loans}} l
LEFT JOIN loan_dates USING (end_of_period, loan_number)
LEFT JOIN countries c USING (country_code)
JOIN report_filters f
    ON (year_from IS NULL OR year(board_approval_date) >= year_from)
    AND (year_to IS NULL OR year(board_approval_date) <= year_to)
    AND (f.region IS NULL OR lower(f.region) = lower(c.region))
    AND (f.country IS NULL OR lower(f.country) = lower(c.country))
    AND (statuses IS NULL OR list_contains([lower(s) FOR s IN statuses], lower(loan_status)))
    AND (loan_types IS NULL OR list_contains([lower(t) FOR t IN loan_types], lower(loan_type)))
