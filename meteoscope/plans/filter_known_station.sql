-- City lines whose station is neither NULL nor the text 'NULL'.
SELECT * FROM city_stations WHERE station IS NOT NULL AND station <> 'NULL'
