corpus AS (
    SELECT *, make_timestamp(epoch_us(tabled_at)) AS tabled_utc, year(tabled_utc)::INT AS tabled_year
    FROM motions
),
{{terms}}
