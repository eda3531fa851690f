SELECT * EXCLUDE (is_guarantor)
FROM {{wide_rows loans loan_money loan_dates loan_thirdparty projects countries}}
