-- uses: outcomes
SELECT line_no, subject_id, label FROM outcomes
