SELECT DISTINCT place_of_service
FROM stored_claims
