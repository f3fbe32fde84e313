SELECT file_name, source.* FROM records WHERE errors.missing_location
