-- $1 over $2 to four places, half away from zero, in whole numbers; null for a zero divisor.
CAST(
    sign($1) * sign($2) * (
        (20000 * CAST(abs($1) * 1000000 AS HUGEINT) + CAST(abs($2) * 1000000 AS HUGEINT))
        // nullif(2 * CAST(abs($2) * 1000000 AS HUGEINT), 0)
    ) AS DOUBLE
) / 10000
