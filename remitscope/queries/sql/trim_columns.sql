SELECT * REPLACE (trim(hosp_name, ' ') AS hosp_name, trim(hosp_address, ' ') AS hosp_address,
                  trim(city, ' ') AS city)
FROM staging_hospitals
