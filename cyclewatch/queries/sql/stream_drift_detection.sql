SELECT * EXCLUDE (resid) FROM detect_drift
