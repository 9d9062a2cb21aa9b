SELECT * EXCLUDE (period) FROM platform_totals WHERE period = '$period'
