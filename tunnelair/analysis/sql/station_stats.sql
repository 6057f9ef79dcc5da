SELECT * FROM station_profiles
