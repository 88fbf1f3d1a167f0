SELECT year, season, share_pct FROM seasons
