WITH encounters AS $silver_encounters FROM $monthly_summary
