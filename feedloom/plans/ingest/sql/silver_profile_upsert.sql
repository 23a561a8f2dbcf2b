SELECT * EXCLUDE (payload_key)
FROM (SELECT * FROM user_profiles UNION ALL BY NAME SELECT * FROM (${profile_versions}) WHERE username IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY username ORDER BY payload_key IS NULL, processed_at DESC, payload_key DESC) = 1
