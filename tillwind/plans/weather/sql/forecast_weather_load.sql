SELECT * EXCLUDE (feed, rain_3h, snow_3h) FROM ${weather_table_rows} WHERE feed = 'forecast'
