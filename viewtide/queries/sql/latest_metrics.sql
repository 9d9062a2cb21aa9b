SELECT * EXCLUDE (period, hours_watched) FROM platform_totals WHERE period = 'latest'
