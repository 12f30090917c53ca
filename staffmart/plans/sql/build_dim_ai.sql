SELECT DISTINCT ai_adoption_level, automation_risk, upskilling_required FROM workforce_records
