-- uses: current_profiles
SELECT id AS user_id, firebase_uid, email, gender, created_at AS user_created_at, profile_created_at
FROM raw_users LEFT JOIN current_profiles USING (firebase_uid)
