SELECT CAST(rolled_up AS INTEGER) AS rolled_up,
    if(rolled_up & 8 = 0, CAST(year(board_approval_date) AS INTEGER), NULL) AS year_approval,
    if(rolled_up & 4 = 0, lower(region), NULL) AS region,
    if(rolled_up & 2 = 0, lower(loan_type), NULL) AS loan_type,
    if(rolled_up & 1 = 0, lower(loan_status), NULL) AS loan_status,
    count(*) AS total_loans, count(DISTINCT project_id) AS count_projects,
    sum(original_principal_amount) AS total_commitment, sum(disbursed_amount) AS total_disbursed,
    sum(borrowers_obligation) AS total_due
FROM (
    SELECT *, unnest(range(16)) AS rolled_up
    FROM {{latest loans}} NATURAL JOIN loan_money NATURAL JOIN loan_dates NATURAL JOIN countries
)
GROUP BY ALL
