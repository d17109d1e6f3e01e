SELECT * EXCLUDE (mic_mean) FROM clinical_pairs_mic
