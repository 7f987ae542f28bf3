(SELECT min(p.description) AS description, sum(total_services)::BIGINT AS times_performed,
        sum(billed) AS total_billed, sum(paid) AS total_paid,
        sum(billed) - sum(paid) AS amount_written_off
 FROM {{ claims }} JOIN stored_procedures p USING (procedure_id)
 GROUP BY lower(hcpcs_code), lower(p.description)
 HAVING total_billed > 1000000
 ORDER BY amount_written_off DESC NULLS LAST, lower(hcpcs_code) NULLS FIRST,
          lower(p.description) NULLS FIRST
 LIMIT 15)
