WITH current AS {{latest loans}}
SELECT * FROM {{shares current loan_status}}
