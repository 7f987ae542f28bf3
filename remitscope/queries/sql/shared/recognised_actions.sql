(SELECT staging_hospitals.*, place, label
 FROM staging_hospitals JOIN {{ enforcement_outcomes }} ON lower(label) = lower(action))
