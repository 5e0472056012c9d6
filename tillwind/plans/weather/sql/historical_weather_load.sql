SELECT * EXCLUDE (feed) FROM ${weather_table_rows} WHERE feed = 'history'
