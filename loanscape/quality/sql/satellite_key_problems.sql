SELECT * FROM {{one_sided_keys loan_money}}
UNION ALL SELECT * FROM {{one_sided_keys loan_dates}}
UNION ALL SELECT * FROM {{one_sided_keys loan_thirdparty}}
