SELECT * EXCLUDE (text, zip_code),
       text[1:4] AS year, text[6:7] AS month, text[9:10] AS day, text[12:19] AS hour, zip_code
FROM merged_rides
