SELECT * FROM league_versions
