SELECT DISTINCT ON (user_id)
       user_id AS firebase_uid, trim(upper(gender), ' ') AS gender, age_range, household_size,
       created_at AS profile_created_at
FROM raw_user_profiles
ORDER BY created_at DESC NULLS LAST, id DESC
