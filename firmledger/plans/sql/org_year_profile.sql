SELECT * EXCLUDE (tin) FROM ${profile_by_tin}
