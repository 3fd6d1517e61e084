-- uses: build_station_names
SELECT station_id, place_name, x AS station_x, y AS station_y
FROM build_station_names JOIN {{grid_metres(build_station_names)}} USING (longitude, latitude)
