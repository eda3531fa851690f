WITH accepted AS {{accepted_rows import_data}},
all_money AS {{history_after loan_money accepted}},
all_dates AS {{history_after loan_dates accepted}},
all_thirdparty AS {{history_after loan_thirdparty accepted}},
all_projects AS {{projects_after accepted}},
all_countries AS {{countries_after accepted}}
SELECT * FROM {{wide_rows accepted all_money all_dates all_thirdparty all_projects all_countries}}
