WITH encounters AS $silver_encounters FROM $flagged_timelines
