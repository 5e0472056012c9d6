SELECT date_queried AS date, * EXCLUDE (feed, date, date_queried) FROM ${weather_table_rows} WHERE feed = 'current'
