WITH RECURSIVE members(org_id, member_id) AS (
    SELECT org_id, org_id FROM organizations
    UNION
    SELECT members.org_id, owned.org_id FROM members JOIN organizations owned ON owned.parent_id = member_id
)
SELECT org_id, org_name, count(DISTINCT member_id) AS member_count, count(encounter_id) AS encounter_count,
    count(DISTINCT patient_id) AS patient_count, count(*) FILTER (is_readmission) AS readmission_count
FROM organizations JOIN members USING (org_id) LEFT JOIN $flagged_encounters ON facility_id = member_id
GROUP BY ALL
