-- uses: valid_lines latest_lines feature_rows outcomes members
WITH classes AS (
    SELECT label, count(*) AS n_members, sum(count(*)) OVER () / (count(*) * count(*) OVER ()) AS balanced
    FROM members
    GROUP BY label
)
SELECT unnest(['None', 'balanced', 'favor_CVD']) AS weighting, label, n_members,
       unnest([1, balanced, if(label = 1, 2.9, 0.25)::DOUBLE]) AS weight
FROM classes
