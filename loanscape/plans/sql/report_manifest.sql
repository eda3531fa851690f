SELECT report, page, (SELECT max(end_of_period) FROM loans) AS end_of_period, n_rows
FROM (
    SELECT 'latest_period' AS report, 'kpis' AS page, count(*) AS n_rows FROM {{latest_period}}
    UNION ALL SELECT 'portfolio_kpis', 'kpis', count(*) FROM {{portfolio_kpis}}
    UNION ALL SELECT 'loans_year_to_date', 'loans', count(*) FROM {{loans_year_to_date}}
    UNION ALL SELECT 'loans_change_per_year', 'loans', count(*) FROM {{loans_change_per_year}}
    UNION ALL SELECT 'loans_running_total', 'loans', count(*) FROM {{loans_running_total}}
    UNION ALL SELECT 'loans_by_type', 'loans', count(*) FROM {{loans_by_type}}
    UNION ALL SELECT 'loans_by_status_group', 'loans', count(*) FROM {{loans_by_status_group}}
    UNION ALL SELECT 'loans_by_status', 'loans', count(*) FROM {{loans_by_status}}
    UNION ALL SELECT 'loans_by_country', 'countries', count(*) FROM {{loans_by_country}}
    UNION ALL SELECT 'countries_per_year', 'countries', count(*) FROM {{countries_per_year}}
    UNION ALL SELECT 'exposure_by_region', 'countries', count(*) FROM {{exposure_by_region}}
    UNION ALL SELECT 'exposure_by_country', 'countries', count(*) FROM {{exposure_by_country}}
    UNION ALL SELECT 'recent_approvals', 'details', count(*) FROM {{recent_approvals}}
    UNION ALL SELECT 'recent_disbursements', 'details', count(*) FROM {{recent_disbursements}}
    UNION ALL SELECT 'upcoming_maturities', 'details', count(*) FROM {{upcoming_maturities}}
)
