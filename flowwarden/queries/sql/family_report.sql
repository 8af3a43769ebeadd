-- uses: stage_reports
SELECT * EXCLUDE (stage) FROM stage_reports WHERE stage = 'family'
