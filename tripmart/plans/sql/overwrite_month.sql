SELECT source.*, source_year, source_month, revision FROM newest_revisions
