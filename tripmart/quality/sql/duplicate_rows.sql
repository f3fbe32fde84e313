SELECT file_name, source.* FROM records QUALIFY row_number() OVER (PARTITION BY file_name, source) > 1
