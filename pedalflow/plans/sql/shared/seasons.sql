-- Each season's summed daily averages and their percentage of the year.
SELECT *, round(round(100 * sum_monthly_avg / sum(sum_monthly_avg) OVER (PARTITION BY year), 9)
                ::DECIMAL(18, 9), 1)::DOUBLE AS share_pct
FROM (
    SELECT year, ['winter', 'spring', 'summer', 'autumn'][(month::INT + 2) // 3] AS season,
           sum(rides / active_days) AS sum_monthly_avg
    FROM months
    GROUP BY ALL
)
