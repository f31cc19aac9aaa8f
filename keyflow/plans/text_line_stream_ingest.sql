-- Every line once, unchanged.
SELECT seq, arrival_ts, value FROM text_lines
