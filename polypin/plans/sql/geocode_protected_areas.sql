SELECT area_id, occurrence_id, designation, iso3
FROM covered_records JOIN protected_areas ON layer = 'protected' AND id = area_id
