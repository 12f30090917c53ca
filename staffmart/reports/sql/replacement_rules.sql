WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER () AS record_no, coalesce(job_status = 'Replaced', false) AS lost
    FROM (SELECT DISTINCT * FROM workforce_records)
),
met AS (
    SELECT record_no, lost, name, name || '=' || value AS condition
    FROM numbered
    UNPIVOT (value FOR name IN (ai_adoption_level, automation_risk, education_level, gender,
        industry, job_role, upskilling_required))
),
profiles(record_no, lost, last_name, profile, conditions) AS (
    SELECT *, 1 FROM met
    UNION ALL
    SELECT met.record_no, met.lost, name, profile || ';' || condition, conditions + 1
    FROM profiles JOIN met ON met.record_no = profiles.record_no AND name > last_name
    WHERE conditions < 3
),
overall AS (SELECT count(*) AS all_records, count(*) FILTER (lost) AS all_replaced FROM numbered)
SELECT profile, conditions, count(*) AS records, count(*) FILTER (lost) AS replaced,
    replaced / records AS confidence, confidence / (all_replaced / all_records) AS lift
FROM profiles, overall
GROUP BY profile, conditions, all_records, all_replaced
HAVING replaced >= 5 AND replaced * 100 >= all_replaced
    AND replaced * all_records >= 2 * records * all_replaced
