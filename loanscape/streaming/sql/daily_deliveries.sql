SELECT fetch_day, count(*) AS n_rows, count(*) - count(period) AS n_undated,
    count(*) FILTER (fetch_day - period > 40) AS n_late, min(period) AS oldest_period, max(period) AS newest_period
FROM (
    SELECT CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS fetch_day,
        if(end_of_period NOT LIKE '0000%'
            AND regexp_full_match(end_of_period, '[0-9]{4}-[0-9]{2}-[0-9]{2}T00:00:00\.000'),
            try_cast(left(end_of_period, 10) AS DATE), NULL) AS period
    FROM api_rows
)
GROUP BY fetch_day
