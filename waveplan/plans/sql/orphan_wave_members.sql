-- Plan rows whose GUID matches no user account of the directory snapshot.
SELECT Wave, ObjectGUID,
       lower(trim(ObjectGUID)) IN (SELECT lower(trim(ObjectGUID)) FROM user_master) AS in_master
FROM wave_members
WHERE lower(trim(ObjectGUID)) NOT IN (SELECT lower(trim(ObjectGUID)) FROM directory_users
                                      WHERE sAMAccountType = 805306368)
