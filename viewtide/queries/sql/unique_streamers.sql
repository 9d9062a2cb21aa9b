SELECT DISTINCT user_name FROM clean
