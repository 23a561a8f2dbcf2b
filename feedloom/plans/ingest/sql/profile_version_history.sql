WITH observations AS (
    SELECT username, processed_at AS valid_from, about, karma
    FROM (SELECT * FROM user_profiles UNION ALL BY NAME SELECT * FROM (${profile_versions}))
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY username, processed_at ORDER BY payload_key DESC NULLS LAST) = 1
),
openings AS (
    SELECT * FROM observations
    WINDOW history AS (PARTITION BY username ORDER BY valid_from)
    QUALIFY row_number() OVER history = 1
         OR about IS DISTINCT FROM lag(about) OVER history OR karma IS DISTINCT FROM lag(karma) OVER history
)
SELECT username, valid_from, lead(valid_from) OVER (PARTITION BY username ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current, about, karma
FROM openings
