SELECT * EXCLUDE (source_file, accepted) FROM file_facts WHERE accepted
