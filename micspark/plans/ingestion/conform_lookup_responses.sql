SELECT * EXCLUDE (requested_at) FROM lookup_answers
