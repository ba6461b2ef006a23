SELECT * FROM team_records
