(SELECT *,
        CASE WHEN npi_number IS NULL THEN 'bad_npi'
             WHEN coalesce(hcpcs_code, '') = '' THEN 'missing_code'
             WHEN ({{ plain(provider_type) }} IN (SELECT lower(provider_type) FROM staging_medicare))
                  IS NOT TRUE THEN 'unmatched_specialty'
             WHEN NOT measures_read THEN 'bad_measure'
             ELSE 'loaded' END AS outcome
 FROM {{ read_lines }})
