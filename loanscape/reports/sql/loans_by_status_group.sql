WITH current AS (SELECT if({{is_finished}}, 'Finished', 'Ongoing') AS status_group FROM {{latest loans}})
SELECT * FROM {{shares current status_group}}
