-- Reviews strictly inside the study box.
SELECT review_id, longitude, latitude, altitude FROM reviews WHERE longitude > 8.1461259::DOUBLE AND longitude < 11.1993265::DOUBLE AND latitude > 56.5824856::DOUBLE AND latitude < 57.750511::DOUBLE
