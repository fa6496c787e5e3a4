members AS (
    SELECT id, line_no AS outcome_line, subject_id, label, features
    FROM feature_rows JOIN outcomes USING (subject_id)
    WHERE label IS NOT NULL AND list_bool_and([isfinite(x) FOR x IN features])
)
