WITH usable AS {{usable_api_rows}},
inserted AS {{inserted_api_rows}},
added_projects AS (
    SELECT min(fetch_id) AS fetch_id FROM inserted ANTI JOIN projects USING (project_id) GROUP BY project_id
),
added_countries AS (
    SELECT min(fetch_id) AS fetch_id
    FROM (SELECT fetch_id, unnest([country_code, guarantor_country_code]) AS country_code FROM inserted)
    ANTI JOIN countries USING (country_code)
    WHERE country_code IS NOT NULL
    GROUP BY country_code
),
lines AS (
    SELECT fetch_id, n_rows,
        (SELECT count(*) FROM usable x WHERE x.fetch_id = f.fetch_id) AS n_usable,
        (SELECT count(*) FROM inserted x WHERE x.fetch_id = f.fetch_id) AS n_inserted,
        (SELECT count(*) FROM added_projects x WHERE x.fetch_id = f.fetch_id) AS new_projects,
        (SELECT count(*) FROM added_countries x WHERE x.fetch_id = f.fetch_id) AS new_countries,
        greatest(
            (SELECT max(end_of_period) FROM loans),
            (SELECT max(end_of_period) FROM inserted x WHERE x.fetch_id <= f.fetch_id)) AS latest_eop
    FROM (SELECT fetch_id, count(*) AS n_rows FROM api_rows GROUP BY fetch_id) f
)
SELECT fetch_id, n_rows, n_rows - n_usable AS n_rejected, n_usable - n_inserted AS n_skipped,
    n_inserted, new_projects, new_countries, latest_eop
FROM lines
