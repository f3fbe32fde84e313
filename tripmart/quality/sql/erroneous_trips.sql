SELECT file_name, source.*, errors.* FROM records WHERE erroneous
