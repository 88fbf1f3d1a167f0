SELECT year, season, sum_monthly_avg, share_pct FROM seasons
