SELECT * EXCLUDE (accepted) FROM file_facts
