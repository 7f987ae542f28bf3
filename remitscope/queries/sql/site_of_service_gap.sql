WITH sites AS (
    SELECT procedure_id, place_of_service AS place, sum(total_services)::BIGINT AS services,
           {{ rate(sum(billed), services) }} AS charge, {{ rate(sum(paid), sum(billed)) }} AS rate
    FROM {{ claims }}
    WHERE valid AND billed_amount > 0 AND total_services > 0
    GROUP BY procedure_id, place_of_service)
SELECT procedure_id, f.services AS facility_services, o.services AS office_services,
       f.charge AS facility_charge, o.charge AS office_charge, f.rate AS facility_rate,
       o.rate AS office_rate, {{ rate(f.rate, o.rate) }} AS rate_ratio
FROM sites f JOIN sites o USING (procedure_id)
WHERE f.place = 'F' AND o.place = 'O'
