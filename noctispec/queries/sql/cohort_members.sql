-- uses: valid_lines latest_lines feature_rows outcomes members
SELECT id, outcome_line, subject_id, label, features FROM members
