SELECT source.*, source_year, source_month FROM all_years
